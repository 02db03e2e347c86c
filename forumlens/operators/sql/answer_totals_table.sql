SELECT owner_user_id, count(DISTINCT id) AS total_answers
FROM post_answers GROUP BY owner_user_id
