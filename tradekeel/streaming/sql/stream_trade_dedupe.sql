SELECT DISTINCT source_file, user_id, coin, side, quantity, trade_time
FROM raw_trades
WHERE source_file IS NOT NULL
