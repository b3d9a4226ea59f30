WITH latest AS (
    FROM {{delivery_headers}}
    QUALIFY row_number() OVER (
        PARTITION BY source_file ORDER BY delivered_at DESC, delivery_id DESC) = 1
), measured AS (
    SELECT source_file, coalesce(sum(strlen(line) + 2), 0)::BIGINT AS size_bytes,
           header AS header_columns, greatest(count(line) - 1, 0) AS row_count
    FROM latest
    LEFT JOIN trade_file_lines USING (delivery_id)
    GROUP BY source_file, header
)
SELECT source_file, size_bytes IS NOT NULL AS file_exists, size_bytes, header_columns, row_count
FROM (SELECT source_file FROM raw_trades UNION SELECT source_file FROM trade_files)
LEFT JOIN measured USING (source_file)
WHERE source_file IS NOT NULL
