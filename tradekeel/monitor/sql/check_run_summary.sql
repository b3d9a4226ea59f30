SELECT source_file, checked_at, count(*) AS checks, count(*) FILTER (status = 'fail') AS failed,
       count(*) FILTER (status = 'warning') AS warned,
       coalesce(list(check_name ORDER BY check_name)
           FILTER (status = 'fail' AND check_name IS NOT NULL), []) AS failed_checks,
       coalesce(list(check_name ORDER BY check_name)
           FILTER (status = 'warning' AND check_name IS NOT NULL), []) AS warned_checks
FROM dq_check_results
WHERE source_file IS NOT NULL AND checked_at IS NOT NULL
GROUP BY 1, 2
