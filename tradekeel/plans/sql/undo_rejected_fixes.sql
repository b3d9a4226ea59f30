SELECT f.source_file, action_id, verdict, rows_removed,
       if(verdict = 'rejected', rows_removed, 0) AS rows_restored,
       rows_loaded - rows_removed + rows_restored AS rows_now
FROM {{apply_recorded_fixes}} f
JOIN {{batch_sizes}} USING (source_file)
JOIN {{action_verdicts}} v ON v.id = action_id
WHERE rows_removed > 0
