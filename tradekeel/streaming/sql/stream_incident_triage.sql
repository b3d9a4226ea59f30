SELECT source_file, decision, count(*) FILTER (status = 'fail') AS failures,
       count(*) FILTER (status = 'warning') AS warnings, min(checked_at) AS opened_at
FROM {{file_issues}}
JOIN {{triage_incidents}} USING (source_file)
GROUP BY 1, 2
