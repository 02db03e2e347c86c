WITH q AS (
    SELECT DISTINCT id AS question_id, accepted_answer_id, epoch_us(creation_date) AS q_us
    FROM post_questions WHERE id IS NOT NULL),
resolved AS (
    SELECT CASE WHEN regexp_full_match(trim(parent_id), '[0-9]+') THEN TRY_CAST(trim(parent_id) AS BIGINT) END AS question_id,
           id, epoch_us(creation_date) AS a_us
    FROM post_answers),
first AS (
    SELECT question_id, min(a_us) AS first_us, count(DISTINCT id) AS answers
    FROM resolved WHERE question_id IS NOT NULL GROUP BY question_id),
created AS (SELECT id, min(epoch_us(creation_date)) AS acc_us FROM post_answers WHERE id IS NOT NULL GROUP BY id)
SELECT q.question_id, f.answers,
       (f.first_us - q.q_us) / 3600000000.0 AS first_answer_hours,
       (c.acc_us - q.q_us) / 3600000000.0 AS accepted_answer_hours
FROM q JOIN first f ON f.question_id = q.question_id
LEFT JOIN created c ON c.id = q.accepted_answer_id
