SELECT source_file, user_id, coin, side, quantity, trade_time, count(*) AS copies,
       min(id) AS first_id
FROM raw_trades
WHERE source_file IS NOT NULL
GROUP BY ALL
HAVING copies > 1
