SELECT user_id, coin, net_quantity, net_cost_usd, current_price_usd,
       try(net_quantity * current_price_usd) AS position_value_usd,
       TIMESTAMP '2025-03-31 08:00:00' AS calculated_at
FROM {{net_positions}}
LEFT JOIN {{latest_prices}} USING (coin)
