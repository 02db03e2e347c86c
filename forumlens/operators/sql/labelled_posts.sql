SELECT post_id, post, tags FROM tagged_posts WHERE tags IS NOT NULL
