SELECT coin, trade_time::DATE AS trade_date, count(*) AS trades, count(price_usd) AS priced_trades,
       count(price_usd) / count(*) AS coverage,
       coalesce(sum(quantity) FILTER (price_usd IS NULL), 0)::DECIMAL(34, 8) AS unpriced_quantity,
       avg(price_lag_seconds) AS mean_lag_seconds
FROM {{value_trades}}
GROUP BY 1, 2
