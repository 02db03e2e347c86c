SELECT nullif(tags, '') AS tags, count(*) AS counts
FROM post_questions GROUP BY nullif(tags, '')
