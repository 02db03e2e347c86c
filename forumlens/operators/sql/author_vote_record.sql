WITH posts AS (SELECT id, owner_user_id AS user_id FROM post_questions WHERE id IS NOT NULL AND owner_user_id IS NOT NULL
               UNION SELECT id, owner_user_id FROM post_answers WHERE id IS NOT NULL AND owner_user_id IS NOT NULL)
SELECT p.user_id, count(DISTINCT p.id) AS posts,
       count(DISTINCT v.id) FILTER (v.vote_type_id = 2) AS up_votes,
       count(DISTINCT v.id) FILTER (v.vote_type_id = 3) AS down_votes,
       count(DISTINCT v.id) FILTER (v.vote_type_id = 12) AS spam_votes,
       count(DISTINCT p.id) FILTER (v.vote_type_id = 12) AS spam_posts
FROM posts p LEFT JOIN post_votes v ON v.post_id = p.id
GROUP BY p.user_id
