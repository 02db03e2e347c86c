WITH once AS (SELECT DISTINCT id, post_id, creation_date, vote_type_id FROM post_votes WHERE post_id IS NOT NULL),
opened AS (
    SELECT *, coalesce(lead(creation_date, 4) OVER w - creation_date <= INTERVAL 1 HOUR, false) AS opens
    FROM once WINDOW w AS (PARTITION BY post_id ORDER BY creation_date, id)),
placed AS (
    SELECT *, bool_or(opens) OVER (PARTITION BY post_id ORDER BY creation_date, id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS inside,
           coalesce(bool_or(opens) OVER (PARTITION BY post_id ORDER BY creation_date, id ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING), false) AS follows
    FROM opened),
numbered AS (
    SELECT *, sum((NOT follows)::INT) OVER (PARTITION BY post_id ORDER BY creation_date, id) AS burst FROM placed WHERE inside)
SELECT post_id, min(creation_date) AS first_vote, max(creation_date) AS last_vote, count(*) AS votes,
       count(*) FILTER (vote_type_id = 12) AS spam_votes
FROM numbered GROUP BY post_id, burst
