SELECT id, source_file
FROM raw_trades
WHERE source_file IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY source_file, user_id, coin, side, quantity, trade_time ORDER BY id) > 1
