WITH incidents AS (
    SELECT source_file, max(batch_date) AS batch_date,
           list(struct_pack(id, check_name, status, details)
                ORDER BY status, checked_at DESC NULLS FIRST, id DESC) AS issues
    FROM {{file_issues}}
    GROUP BY 1
), examples AS (
    SELECT source_file,
           list(id ORDER BY id) FILTER (quantity IS NULL AND raw_quantity IS NOT NULL)
               AS unreadable,
           list(id ORDER BY id) FILTER (side IS NULL) AS sideless
    FROM raw_trades
    GROUP BY 1
)
SELECT incidents.*, coalesce(rows_loaded, 0) AS rows_loaded,
       coalesce(duplicate_groups, 0) AS duplicate_groups,
       coalesce(unreadable[:5], []) AS bad_quantity_ids,
       coalesce(sideless[:5], []) AS null_side_ids,
       source_file IN (SELECT source_file FROM trade_files) AS file_exists
FROM incidents
LEFT JOIN {{check_duplicate_rows}} USING (source_file)
LEFT JOIN examples USING (source_file)
