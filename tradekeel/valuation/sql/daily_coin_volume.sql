SELECT coin, trade_time::DATE AS trade_date, count(*) AS trades, count(DISTINCT user_id) AS traders,
       coalesce(sum(quantity) FILTER (side = 'buy'), 0)::DECIMAL(34, 8) AS buy_quantity,
       coalesce(sum(quantity) FILTER (side = 'sell'), 0)::DECIMAL(34, 8) AS sell_quantity,
       sum(trade_value_usd) AS volume_usd,
       volume_usd::DOUBLE / (sum(quantity) FILTER (price_usd IS NOT NULL))::DOUBLE
           AS average_price_usd
FROM {{value_trades}}
GROUP BY 1, 2
