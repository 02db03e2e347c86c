SELECT id, post_id, user_id FROM post_comments WHERE user_id IS NOT NULL AND user_id <> 0
