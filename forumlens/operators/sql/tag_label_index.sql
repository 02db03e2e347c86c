WITH split AS (
    SELECT post_id, post, tags, CAST(CAST('0x' || substr(md5('100:' || CAST(post_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 AS INTEGER) AS bucket, CAST(CAST('0x' || substr(md5('100:' || CAST(post_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 AS INTEGER) < 75 AS is_train
    FROM tagged_posts WHERE tags IS NOT NULL), labels AS (
    SELECT tags, count(*) AS train_rows,
           CAST(row_number() OVER (ORDER BY count(*) DESC, tags) - 1 AS DOUBLE) AS label_index
    FROM split WHERE is_train GROUP BY tags)
SELECT * FROM labels
