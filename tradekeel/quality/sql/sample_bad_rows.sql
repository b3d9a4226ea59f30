SELECT issue_type, id, source_file,
       (row_number() OVER (PARTITION BY source_file, issue_type ORDER BY id))::INT AS place,
       user_id, coin, side, quantity, raw_quantity, trade_time
FROM (
    SELECT 'any' AS issue_type, * FROM raw_trades
    UNION ALL
    SELECT 'null_side', * FROM raw_trades WHERE side IS NULL
    UNION ALL
    SELECT 'null_quantity', * FROM raw_trades WHERE quantity IS NULL AND raw_quantity IS NOT NULL
)
WHERE source_file IS NOT NULL
QUALIFY place <= 5
