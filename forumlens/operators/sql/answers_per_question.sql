WITH resolved AS (
    SELECT CASE WHEN regexp_full_match(trim(parent_id), '[0-9]+') THEN TRY_CAST(trim(parent_id) AS BIGINT) END AS question_id, id, owner_user_id FROM post_answers)
SELECT q.id AS question_id, count(DISTINCT r.id) AS answers, count(DISTINCT r.owner_user_id) AS answerers
FROM (SELECT DISTINCT id FROM post_questions) q
LEFT JOIN resolved r ON r.question_id = q.id
GROUP BY q.id
