SELECT id, (row_number() OVER (ORDER BY checked_at DESC NULLS FIRST, id DESC))::INT AS place,
       checked_at, table_name, check_name, status, details
FROM dq_check_results
QUALIFY place <= 500 AND status IN ('fail', 'warning')
