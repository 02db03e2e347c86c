SELECT DISTINCT id, post_id, user_id, score, text, user_display_name, creation_date AT TIME ZONE 'UTC' AS creation_date
FROM post_comments
