SELECT CAST(creation_date AT TIME ZONE 'UTC' AS DATE) AS day,
       count(DISTINCT id) AS spam_votes, count(DISTINCT post_id) AS spam_posts
FROM post_votes WHERE vote_type_id = 12
GROUP BY CAST(creation_date AT TIME ZONE 'UTC' AS DATE)
