WITH active AS (
    SELECT DISTINCT user_id, CAST(date_trunc('month', creation_date) AS DATE) AS month
    FROM (SELECT owner_user_id AS user_id, creation_date FROM post_questions
          UNION ALL SELECT owner_user_id, creation_date FROM post_answers
          UNION ALL SELECT user_id, creation_date FROM post_comments)
    WHERE user_id <> 0 AND creation_date IS NOT NULL),
cohorts AS (SELECT user_id, min(month) AS cohort FROM active GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS size FROM cohorts GROUP BY cohort)
SELECT c.cohort, date_diff('month', c.cohort, a.month) AS months_since, count(*) AS users, count(*) / any_value(s.size) AS share
FROM active a JOIN cohorts c ON c.user_id = a.user_id JOIN sizes s ON s.cohort = c.cohort
GROUP BY 1, 2
