SELECT v.post_id, c.user_id
FROM post_votes v JOIN post_comments c ON c.id = v.post_id
WHERE v.vote_type_id = 12 AND c.user_id <> 0
