SELECT post_id, CAST(creation_date AT TIME ZONE 'UTC' AS DATE) AS day,
       count(DISTINCT id) AS votes, count(DISTINCT CASE WHEN vote_type_id = 12 THEN id END) AS spam_votes
FROM post_votes WHERE post_id IS NOT NULL
GROUP BY post_id, CAST(creation_date AT TIME ZONE 'UTC' AS DATE)
