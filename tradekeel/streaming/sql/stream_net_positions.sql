SELECT user_id, coin, sum(moved)::DECIMAL(34, 8) AS net_quantity, count(*) AS trades,
       max(trade_time) AS last_trade_time
FROM {{signed_trades}}
GROUP BY 1, 2
