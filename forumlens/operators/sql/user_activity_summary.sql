WITH latest AS (
    SELECT id, display_name, creation_date, last_access_date, reputation, up_votes, down_votes, views
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id
            ORDER BY last_access_date DESC NULLS LAST, reputation DESC NULLS LAST, views DESC NULLS LAST,
                     up_votes DESC NULLS LAST, display_name ASC NULLS LAST, creation_date ASC NULLS LAST,
                     down_votes ASC NULLS LAST) AS rn
        FROM site_users)
    WHERE rn = 1),
answered AS (SELECT owner_user_id AS id, count(DISTINCT id) AS answers FROM post_answers GROUP BY owner_user_id),
accepted AS (
    SELECT a.owner_user_id AS id, count(DISTINCT a.id) AS accepted_answers
    FROM post_answers a WHERE a.id IN (SELECT accepted_answer_id FROM post_questions WHERE accepted_answer_id IS NOT NULL)
    GROUP BY a.owner_user_id),
commented AS (SELECT user_id AS id, count(DISTINCT id) AS comments FROM post_comments GROUP BY user_id)
SELECT l.id, l.display_name, l.reputation, l.views,
       coalesce(an.answers, 0) AS answers, coalesce(ac.accepted_answers, 0) AS accepted_answers,
       coalesce(c.comments, 0) AS comments
FROM latest l
LEFT JOIN answered an ON an.id = l.id
LEFT JOIN accepted ac ON ac.id = l.id
LEFT JOIN commented c ON c.id = l.id
