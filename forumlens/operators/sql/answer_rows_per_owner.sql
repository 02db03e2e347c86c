SELECT owner_user_id, count(id) AS answer_rows
FROM post_answers GROUP BY owner_user_id
