SELECT id AS action_id, batch_date AS alert_date,
       CASE decision WHEN 'auto_fix' THEN '✅' WHEN 'needs_approval' THEN '⚠️'
                     WHEN 'escalate' THEN '🚨' ELSE '❓' END AS icon,
       confidence_text,
       concat_ws(chr(10), concat(icon, ' Incident', ' of ' || batch_date), 'Decided: ' || decision,
                 'Confidence: ' || confidence_text, 'Why: ' || diagnosis, 'Done: ' || action_taken,
                 'File: ' || source_file) AS message
FROM {{shown_actions}}
