WITH ranked AS (
    SELECT c.user_id, count(*) AS spam_pairs, count(DISTINCT v.post_id) AS spam_posts
    FROM post_votes v JOIN post_comments c ON c.id = v.post_id
    WHERE v.vote_type_id = 12 AND c.user_id <> 0
    GROUP BY c.user_id), latest AS (
    SELECT id, display_name, creation_date, last_access_date, reputation, up_votes, down_votes, views
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id
            ORDER BY last_access_date DESC NULLS LAST, reputation DESC NULLS LAST, views DESC NULLS LAST,
                     up_votes DESC NULLS LAST, display_name ASC NULLS LAST, creation_date ASC NULLS LAST,
                     down_votes ASC NULLS LAST) AS rn
        FROM site_users)
    WHERE rn = 1),
top AS (
    SELECT *, CAST(row_number() OVER (ORDER BY spam_pairs DESC, user_id) AS INTEGER) AS rank
    FROM ranked ORDER BY rank LIMIT 100)
SELECT t.user_id, l.display_name, l.reputation, t.spam_pairs, t.spam_posts, t.rank
FROM top t LEFT JOIN latest l ON l.id = t.user_id
ORDER BY t.rank
