SELECT nullif(tags, '') AS tags, count(DISTINCT id) AS questions
FROM post_questions GROUP BY nullif(tags, '')
ORDER BY questions DESC, tags ASC NULLS LAST
