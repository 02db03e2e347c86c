WITH ranked AS (
    SELECT c.user_id, count(*) AS spam_pairs, count(DISTINCT v.post_id) AS spam_posts
    FROM post_votes v JOIN post_comments c ON c.id = v.post_id
    WHERE v.vote_type_id = 12 AND c.user_id <> 0
    GROUP BY c.user_id)
SELECT * FROM ranked ORDER BY spam_pairs DESC, user_id
