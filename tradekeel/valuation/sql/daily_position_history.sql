WITH days AS (
    SELECT user_id, coin, trade_time::DATE AS trade_date, sum(moved)::DECIMAL(34, 8) AS day_change
    FROM {{signed_trades}}
    GROUP BY 1, 2, 3
), running AS (
    SELECT *, (sum(day_change) OVER (PARTITION BY user_id, coin ORDER BY trade_date))
                  ::DECIMAL(34, 8) AS net_quantity
    FROM days
)
SELECT r.*, p.price_usd AS close_price_usd, try(net_quantity * p.price_usd) AS position_value_usd
FROM running r
ASOF LEFT JOIN {{stage_hourly_prices}} p
    ON p.coin = r.coin AND r.trade_date + INTERVAL 1 DAY > p.fetched_at
