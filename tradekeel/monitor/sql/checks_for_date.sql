SELECT id, row_number() OVER (ORDER BY checked_at DESC, id DESC) AS place, check_name, status,
       details, checked_at
FROM dq_check_results
WHERE checked_at::DATE = DATE '2025-03-30'
