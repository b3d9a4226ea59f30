SELECT i.source_file, opened_at, count(a.id) OVER (PARTITION BY i.source_file) AS responses,
       a.id AS action_id, a.decision,
       (epoch_us(a.decided_at) - epoch_us(opened_at)) / 1e6 AS response_seconds
FROM (SELECT source_file, min(checked_at) AS opened_at FROM {{file_issues}} GROUP BY 1) i
LEFT JOIN agent_actions a ON a.source_file = i.source_file AND a.decided_at >= opened_at
WHERE opened_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY i.source_file ORDER BY a.decided_at, a.id) = 1
