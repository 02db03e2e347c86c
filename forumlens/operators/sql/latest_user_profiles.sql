WITH latest AS (
    SELECT id, display_name, creation_date, last_access_date, reputation, up_votes, down_votes, views
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id
            ORDER BY last_access_date DESC NULLS LAST, reputation DESC NULLS LAST, views DESC NULLS LAST,
                     up_votes DESC NULLS LAST, display_name ASC NULLS LAST, creation_date ASC NULLS LAST,
                     down_votes ASC NULLS LAST) AS rn
        FROM site_users)
    WHERE rn = 1)
SELECT * FROM latest
