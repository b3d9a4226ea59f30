WITH latest AS (
    FROM agent_replies
    JOIN {{parse_agent_decisions}} USING (reply_id)
    QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY replied_at DESC, reply_id DESC) = 1
)
SELECT source_file, issues, coalesce(r.decision, 'escalate') AS decision,
       coalesce(r.confidence, 0.3) AS confidence,
       coalesce(r.diagnosis, 'No structured response from agent') AS diagnosis,
       coalesce(if(r.decision = 'auto_fix', messages, NULL), r.action_taken,
                'Manual review required') AS action_taken,
       if(r.decision = 'auto_fix', would_remove, 0) AS rows_removed,
       rows_before - rows_removed AS rows_left
FROM {{fix_outcomes}}
LEFT JOIN latest r USING (source_file)
