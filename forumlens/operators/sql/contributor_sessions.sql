WITH best AS (
    SELECT id, owner_user_id AS user_id, creation_date FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY score DESC NULLS LAST) AS n FROM post_answers WHERE id IS NOT NULL)
    WHERE n = 1),
made AS (
    SELECT user_id, creation_date, kind FROM (
        SELECT DISTINCT id, owner_user_id AS user_id, creation_date, 'q' AS kind FROM post_questions
        UNION ALL SELECT id, user_id, creation_date, 'a' FROM best
        UNION ALL SELECT DISTINCT id, user_id, creation_date, 'c' FROM post_comments)
    WHERE user_id <> 0 AND creation_date IS NOT NULL),
marked AS (
    SELECT *, coalesce(creation_date - lag(creation_date) OVER w > INTERVAL 2 HOURS, true) AS starts
    FROM made WINDOW w AS (PARTITION BY user_id ORDER BY creation_date)),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY creation_date) AS session FROM marked)
SELECT user_id, min(creation_date) AS session_start, max(creation_date) AS session_end,
       count(*) FILTER (kind = 'q') AS questions, count(*) FILTER (kind = 'a') AS answers, count(*) FILTER (kind = 'c') AS comments
FROM numbered GROUP BY user_id, session
