SELECT id, (row_number() OVER (ORDER BY decided_at DESC NULLS FIRST, id DESC))::INT AS place,
       decided_at, decision, confidence_text, diagnosis, action_taken, human_feedback
FROM {{shown_actions}}
QUALIFY place <= 200
