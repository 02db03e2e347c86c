WITH split AS (
    SELECT post_id, post, tags, CAST(CAST('0x' || substr(md5('100:' || CAST(post_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 AS INTEGER) AS bucket, CAST(CAST('0x' || substr(md5('100:' || CAST(post_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 AS INTEGER) < 75 AS is_train
    FROM tagged_posts WHERE tags IS NOT NULL)
SELECT post_id, tags, bucket, is_train FROM split
