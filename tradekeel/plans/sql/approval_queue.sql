SELECT id AS action_id, source_file, decided_at, coalesce(verdict, 'pending') AS state, given_at
FROM {{action_verdicts}}
WHERE decision = 'needs_approval'
