WITH questions AS (SELECT id, min(creation_date) AS asked FROM post_questions WHERE id IS NOT NULL GROUP BY id),
answers AS (
    SELECT CASE WHEN regexp_full_match(trim(parent_id), '[0-9]+') THEN TRY_CAST(trim(parent_id) AS BIGINT) END AS id,
           min(creation_date) AS answered
    FROM post_answers GROUP BY 1),
hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(asked)), date_trunc('hour', max(asked)), INTERVAL 1 HOUR)) AS hour
    FROM questions),
waits AS (SELECT asked, answered FROM questions LEFT JOIN answers USING (id))
SELECT hour,
       count(*) FILTER (asked >= hour) AS asked,
       count(*) FILTER (answered IS NULL OR answered >= hour + INTERVAL 1 HOUR) AS open
FROM hours JOIN waits ON asked < hour + INTERVAL 1 HOUR
GROUP BY hour
