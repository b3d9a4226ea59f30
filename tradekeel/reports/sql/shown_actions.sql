WITH split AS (
    SELECT *, floor(confidence_score * 100)::BIGINT AS whole, confidence_score * 100 - whole AS rest
    FROM agent_actions
)
SELECT * EXCLUDE (whole, rest),
       coalesce((whole + (rest > 0.5 OR (rest = 0.5 AND whole % 2 != 0))::INT) || '%', '—')
           AS confidence_text
FROM split
