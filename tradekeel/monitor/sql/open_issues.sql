SELECT id, checked_at::DATE AS check_date,
       row_number() OVER (PARTITION BY check_date ORDER BY status, checked_at DESC, id DESC)
           AS place,
       table_name, check_name, status, details, source_file
FROM dq_check_results
WHERE status IN ('fail', 'warning') AND checked_at IS NOT NULL
