SELECT reason, count(*) AS rows FROM (
    SELECT CASE
        WHEN owner_user_id IS NULL THEN 'no_owner'
        WHEN (CASE WHEN regexp_full_match(trim(parent_id), '[0-9]+') THEN TRY_CAST(trim(parent_id) AS BIGINT) END) IS NULL THEN 'bad_parent'
        WHEN post_type_id IS NULL OR post_type_id <> 2 THEN 'wrong_type'
        WHEN score IS NULL THEN 'no_score'
        ELSE 'ok' END AS reason
    FROM post_answers)
GROUP BY reason
