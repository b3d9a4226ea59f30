SELECT user_id, coin, sum(direction * quantity)::DECIMAL(34, 8) AS net_quantity,
       sum(if(direction = 0, 0, direction * trade_value_usd))::DECIMAL(38, 16) AS net_cost_usd,
       count(*) AS trades,
       count(*) FILTER (direction = 0 OR price_usd IS NOT NULL) AS costed_trades
FROM (SELECT *, CASE side WHEN 'buy' THEN 1 WHEN 'sell' THEN -1 ELSE 0 END AS direction
      FROM {{value_trades}})
GROUP BY 1, 2
