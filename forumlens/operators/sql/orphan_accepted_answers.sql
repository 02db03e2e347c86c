SELECT DISTINCT id AS question_id, accepted_answer_id
FROM post_questions
WHERE accepted_answer_id IS NOT NULL
  AND accepted_answer_id NOT IN (SELECT id FROM post_answers WHERE id IS NOT NULL)
