SELECT *
FROM dq_check_results
WHERE status IN ('fail', 'warning') AND source_file IS NOT NULL
