WITH q AS (SELECT DISTINCT id, tags, owner_user_id, accepted_answer_id FROM post_questions WHERE id IS NOT NULL),
t AS (SELECT DISTINCT id, tag FROM (SELECT id, unnest(string_split(tags, '|')) AS tag FROM q) WHERE tag <> ''),
record AS (SELECT t.tag, a.owner_user_id AS user_id, count(DISTINCT a.id) AS record
           FROM q JOIN t ON t.id = q.id JOIN post_answers a ON a.id = q.accepted_answer_id
           WHERE a.owner_user_id IN (SELECT id FROM site_users) GROUP BY 1, 2),
experts AS (SELECT * FROM record QUALIFY row_number() OVER (PARTITION BY tag ORDER BY record DESC, user_id) <= 20),
answered AS (SELECT DISTINCT TRY_CAST(trim(parent_id) AS BIGINT) AS id FROM post_answers
             WHERE regexp_full_match(trim(parent_id), '[0-9]+')),
points AS (SELECT q.id AS question_id, e.user_id, CAST(sum(e.record) AS BIGINT) AS points
           FROM q JOIN t ON t.id = q.id JOIN experts e ON e.tag = t.tag
           WHERE NOT EXISTS (SELECT 1 FROM answered a WHERE a.id = q.id) AND e.user_id IS DISTINCT FROM q.owner_user_id
           GROUP BY 1, 2)
SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY points DESC, user_id) AS rank, user_id, points
FROM points QUALIFY rank <= 5
