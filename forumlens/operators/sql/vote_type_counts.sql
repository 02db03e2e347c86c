SELECT v.vote_type_id, t.name, count(DISTINCT v.id) AS votes, count(*) AS vote_rows
FROM post_votes v LEFT JOIN vote_types t ON t.id = v.vote_type_id
GROUP BY v.vote_type_id, t.name
