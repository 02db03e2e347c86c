WITH rows_per_owner AS (
    SELECT owner_user_id, count(id) AS total_answers
    FROM post_answers WHERE owner_user_id IS NOT NULL GROUP BY owner_user_id),
pairs AS (
    SELECT a.owner_user_id, count(*) AS accepted_answers
    FROM post_answers a JOIN post_questions q ON a.id = q.accepted_answer_id
    WHERE a.owner_user_id IS NOT NULL GROUP BY a.owner_user_id)
SELECT r.owner_user_id, p.accepted_answers, r.total_answers,
       CAST(p.accepted_answers * 100 // r.total_answers AS BIGINT) AS accepted_pct
FROM rows_per_owner r JOIN pairs p ON p.owner_user_id = r.owner_user_id
WHERE p.accepted_answers > 0
