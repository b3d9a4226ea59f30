SELECT min(id) AS first_id, user_id, coin, side, quantity, trade_time,
       arg_min(source_file, id) AS first_file, count(DISTINCT source_file) AS files,
       count(*) AS copies
FROM raw_trades
WHERE source_file IS NOT NULL AND quantity IS NOT NULL
GROUP BY ALL
HAVING files > 1
