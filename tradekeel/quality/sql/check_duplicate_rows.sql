SELECT source_file, rows_loaded, count(copies) AS duplicate_groups,
       duplicate_groups / rows_loaded AS ratio,
       CASE WHEN ratio > 0.05 THEN 'fail' WHEN ratio > 0 THEN 'warning' ELSE 'pass' END AS status
FROM {{batch_sizes}}
LEFT JOIN {{duplicate_groups}} USING (source_file)
GROUP BY 1, 2
