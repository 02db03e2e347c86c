SELECT id, post_id, vote_type_id, user_id, bounty_amount, creation_date AT TIME ZONE 'UTC' AS creation_date
FROM post_votes WHERE vote_type_id = 12
