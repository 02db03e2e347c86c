WITH q AS (SELECT DISTINCT id, tags, creation_date, CAST(date_trunc('month', creation_date) AS DATE) AS month
           FROM post_questions WHERE id IS NOT NULL),
t AS (SELECT DISTINCT id, tag FROM (SELECT id, unnest(string_split(tags, '|')) AS tag FROM q) WHERE tag <> ''),
first AS (SELECT CASE WHEN regexp_full_match(trim(parent_id), '[0-9]+') THEN TRY_CAST(trim(parent_id) AS BIGINT) END AS id,
                 min(epoch_us(creation_date)) AS us
          FROM post_answers GROUP BY 1),
site AS (SELECT month, count(*) AS questions FROM q GROUP BY month)
SELECT t.tag, q.month, count(*) AS questions, count(*) / any_value(site.questions) AS share, count(first.id) AS answered,
       median(first.us - epoch_us(q.creation_date)) / 3600000000.0 AS median_hours
FROM q JOIN t ON t.id = q.id JOIN site ON site.month = q.month LEFT JOIN first ON first.id = q.id
GROUP BY t.tag, q.month
