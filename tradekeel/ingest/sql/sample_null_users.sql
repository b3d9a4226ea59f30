SELECT delivery_id, line_no, source_file, line,
       count(*) OVER (PARTITION BY delivery_id) AS null_user_rows
FROM {{bound_lines}}
WHERE user_id IS NULL
QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY line_no) <= 5
