WITH totals AS (
    SELECT owner_user_id, count(DISTINCT id) AS total_answers
    FROM post_answers GROUP BY owner_user_id),
accepted AS (
    SELECT a.owner_user_id, count(DISTINCT a.id) AS accepted_answers
    FROM post_answers a JOIN post_questions q ON a.id = q.accepted_answer_id
    WHERE a.owner_user_id IS NOT NULL
    GROUP BY a.owner_user_id),
rate AS (
    SELECT t.owner_user_id, c.accepted_answers, t.total_answers,
           CAST(c.accepted_answers AS DOUBLE) * 100 / CAST(t.total_answers AS DOUBLE) AS accepted_pct
    FROM totals t JOIN accepted c ON t.owner_user_id = c.owner_user_id
    WHERE c.accepted_answers > 0)
SELECT * FROM rate
