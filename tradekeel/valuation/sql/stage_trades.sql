SELECT id, trim(user_id, ' ') AS user_id, upper(trim(coin, ' ')) AS coin,
       lower(trim(side, ' ')) AS side, quantity, trade_time, source_file, ingested_at
FROM raw_trades
WHERE quantity > 0
