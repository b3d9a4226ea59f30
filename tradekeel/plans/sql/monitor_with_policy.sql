SELECT source_file, issues, decision, cause, confidence,
       if(decision = 'auto_fix', would_remove, 0) AS rows_removed,
       rows_before - rows_removed AS rows_left
FROM {{triage_incidents}}
JOIN {{fix_outcomes}} USING (source_file)
