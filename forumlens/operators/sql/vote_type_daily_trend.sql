SELECT vote_type_id, CAST(creation_date AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT id) AS votes
FROM post_votes WHERE id IS NOT NULL
GROUP BY vote_type_id, CAST(creation_date AT TIME ZONE 'UTC' AS DATE)
