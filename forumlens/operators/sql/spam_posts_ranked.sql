WITH votes AS (SELECT DISTINCT id, post_id, vote_type_id FROM post_votes WHERE post_id IS NOT NULL)
SELECT post_id,
       count(DISTINCT CASE WHEN vote_type_id = 12 THEN id END) AS spam_votes,
       count(DISTINCT id) AS all_votes,
       CAST(count(DISTINCT CASE WHEN vote_type_id = 12 THEN id END) AS DOUBLE) / count(DISTINCT id) AS spam_share
FROM votes GROUP BY post_id
HAVING count(DISTINCT CASE WHEN vote_type_id = 12 THEN id END) > 0
ORDER BY spam_votes DESC, post_id
