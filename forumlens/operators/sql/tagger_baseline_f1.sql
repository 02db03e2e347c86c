WITH split AS (
    SELECT post_id, post, tags, CAST(CAST('0x' || substr(md5('100:' || CAST(post_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 AS INTEGER) AS bucket, CAST(CAST('0x' || substr(md5('100:' || CAST(post_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 AS INTEGER) < 75 AS is_train
    FROM tagged_posts WHERE tags IS NOT NULL), labels AS (
    SELECT tags, count(*) AS train_rows,
           CAST(row_number() OVER (ORDER BY count(*) DESC, tags) - 1 AS DOUBLE) AS label_index
    FROM split WHERE is_train GROUP BY tags),
majority AS (SELECT tags FROM labels WHERE label_index = 0),
held AS (SELECT tags FROM split WHERE NOT is_train),
hits AS (SELECT count(*) AS n FROM held WHERE tags = (SELECT tags FROM majority))
SELECT (SELECT tags FROM majority) AS majority_tag,
       (SELECT count(*) FROM held) AS held_out_rows,
       CASE WHEN (SELECT n FROM hits) = 0 THEN 0.0 ELSE
         (CAST((SELECT n FROM hits) AS DOUBLE) / (SELECT count(*) FROM held))
         * (2 * (CAST((SELECT n FROM hits) AS DOUBLE) / (SELECT count(*) FROM held)) * 1.0
            / ((CAST((SELECT n FROM hits) AS DOUBLE) / (SELECT count(*) FROM held)) + 1.0)) END AS baseline_f1
