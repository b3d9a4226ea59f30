WITH positions AS (
    SELECT t.user_id, t.coin, count(s.id) AS surplus_trades,
           sum(moved)::DECIMAL(34, 8) AS net_quantity_before,
           sum(if(s.id IS NULL, moved, 0))::DECIMAL(34, 8) AS net_quantity_after
    FROM {{signed_trades}} t
    LEFT JOIN {{surplus_trades}} s ON s.id = t.id
    GROUP BY 1, 2
)
SELECT positions.*,
       try((net_quantity_after - net_quantity_before) * current_price_usd) AS value_change_usd
FROM positions
LEFT JOIN {{latest_prices}} USING (coin)
WHERE surplus_trades > 0
