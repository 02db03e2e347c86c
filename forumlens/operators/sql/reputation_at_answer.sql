WITH given AS (
    SELECT id AS answer_id, owner_user_id AS user_id, creation_date FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY score DESC NULLS LAST) AS n FROM post_answers WHERE id IS NOT NULL)
    WHERE n = 1 AND owner_user_id IS NOT NULL),
snapshots AS (
    SELECT id, last_access_date, reputation, views, up_votes, try_strptime(last_access_date, '%Y-%m-%d %H:%M:%S') AS at
    FROM site_users WHERE regexp_full_match(last_access_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')),
ranked AS (
    SELECT g.answer_id, g.user_id, s.last_access_date AS snapshot_date, s.reputation, s.views,
           row_number() OVER (PARTITION BY g.answer_id ORDER BY s.at DESC NULLS LAST, s.reputation DESC NULLS LAST, s.views DESC NULLS LAST) AS n
    FROM given g LEFT JOIN snapshots s ON s.id = g.user_id AND s.at <= g.creation_date)
SELECT answer_id, user_id, snapshot_date, reputation, views FROM ranked WHERE n = 1
