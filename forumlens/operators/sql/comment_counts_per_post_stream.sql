SELECT post_id, count(DISTINCT id) AS comments,
       count(DISTINCT CASE WHEN user_id <> 0 THEN user_id END) AS commenters
FROM post_comments GROUP BY post_id
