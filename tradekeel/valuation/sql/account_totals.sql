WITH positions AS (
    SELECT user_id, held, held * current_price_usd AS worth
    FROM (SELECT user_id, coin, sum(moved) AS held FROM {{signed_trades}} GROUP BY 1, 2)
    LEFT JOIN {{latest_prices}} USING (coin)
)
SELECT user_id, count(*) FILTER (held != 0) AS open_positions,
       count(*) FILTER (held != 0 AND worth IS NULL) AS unvalued_positions,
       coalesce(sum(worth) FILTER (worth > 0), 0)::DECIMAL(38, 16) AS long_value_usd,
       coalesce(sum(worth) FILTER (worth < 0), 0)::DECIMAL(38, 16) AS short_value_usd,
       coalesce(sum(worth), 0)::DECIMAL(38, 16) AS total_value_usd
FROM positions
GROUP BY 1
