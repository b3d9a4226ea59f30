SELECT a.*, f.given_at,
       coalesce(f.verdict, if(human_feedback IN ('approved', 'rejected'), human_feedback, NULL))
           AS verdict
FROM agent_actions a
LEFT JOIN action_feedback f ON f.action_id = a.id AND f.verdict IN ('approved', 'rejected')
QUALIFY row_number() OVER (
    PARTITION BY a.id ORDER BY f.given_at DESC NULLS LAST, f.verdict = 'rejected' DESC) = 1
