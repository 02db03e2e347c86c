WITH q AS (SELECT DISTINCT id, tags FROM post_questions WHERE id IS NOT NULL),
t AS (SELECT DISTINCT id, tag FROM (SELECT id, unnest(string_split(tags, '|')) AS tag FROM q) WHERE tag <> ''),
n AS (SELECT tag, count(*) AS carrying FROM t GROUP BY tag),
pairs AS (SELECT a.tag, b.tag AS related_tag, count(*) AS questions
          FROM t a JOIN t b ON a.id = b.id AND a.tag <> b.tag GROUP BY a.tag, b.tag)
SELECT p.tag, p.related_tag, p.questions, p.questions / x.carrying AS confidence,
       p.questions / x.carrying / (y.carrying / (SELECT count(*) FROM q)) AS lift
FROM pairs p JOIN n x ON x.tag = p.tag JOIN n y ON y.tag = p.related_tag
