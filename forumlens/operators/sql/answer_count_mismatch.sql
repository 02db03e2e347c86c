WITH resolved AS (
    SELECT CASE WHEN regexp_full_match(trim(parent_id), '[0-9]+') THEN TRY_CAST(trim(parent_id) AS BIGINT) END AS question_id, id FROM post_answers),
stated AS (SELECT DISTINCT id, answer_count FROM post_questions WHERE answer_count IS NOT NULL)
SELECT s.id AS question_id, s.answer_count, count(DISTINCT r.id) AS found
FROM stated s LEFT JOIN resolved r ON r.question_id = s.id
GROUP BY s.id, s.answer_count
HAVING count(DISTINCT r.id) <> s.answer_count
