SELECT reason, count(*) AS rows, count(DISTINCT id) AS stored FROM (
    SELECT v.id, CASE
        WHEN v.post_id IS NULL THEN 'no_post'
        WHEN t.id IS NULL THEN 'unknown_type'
        ELSE 'ok' END AS reason
    FROM post_votes v LEFT JOIN vote_types t ON t.id = v.vote_type_id)
GROUP BY reason
