SELECT trade_time::DATE AS trade_date, (ingested_at::DATE - trade_time::DATE)::INT AS delay_days,
       count(*) AS trades, count(DISTINCT source_file) AS files,
       sum(trades) OVER (PARTITION BY trade_date ORDER BY delay_days)
           / sum(trades) OVER (PARTITION BY trade_date) AS arrived_share
FROM raw_trades
WHERE ingested_at IS NOT NULL
GROUP BY 1, 2
