SELECT source_file, id AS action_id, coalesce(messages, action_taken) AS action_taken,
       coalesce(would_remove, 0) AS rows_removed
FROM agent_actions
LEFT JOIN {{fix_outcomes}} USING (source_file)
WHERE source_file IS NOT NULL
QUALIFY decision = 'auto_fix'
    AND row_number() OVER (
        PARTITION BY source_file ORDER BY decided_at DESC NULLS LAST, id DESC) = 1
