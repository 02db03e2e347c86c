SELECT a.id AS answer_id, a.owner_user_id, q.id AS question_id
FROM post_answers a JOIN post_questions q ON a.id = q.accepted_answer_id
