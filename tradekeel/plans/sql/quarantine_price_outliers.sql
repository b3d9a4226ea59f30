WITH remaining AS MATERIALIZED (FROM raw_prices ANTI JOIN {{price_outliers}} USING (id)),
revalued AS (WITH raw_prices AS (FROM remaining) FROM {{value_trades}}),
rebuilt AS (WITH raw_prices AS (FROM remaining) FROM {{portfolio_value}}),
counts AS (
    SELECT s.user_id, s.coin,
           count(*) FILTER (s.price_usd IS DISTINCT FROM r.price_usd
                            OR s.price_fetched_at IS DISTINCT FROM r.price_fetched_at)
               AS restated_trades
    FROM {{value_trades}} s
    JOIN revalued r USING (trade_id)
    GROUP BY 1, 2
)
SELECT user_id, coin, restated_trades, stored.net_cost_usd AS old_net_cost_usd,
       rebuilt.net_cost_usd, stored.position_value_usd AS old_position_value_usd,
       rebuilt.position_value_usd
FROM {{portfolio_value}} stored
JOIN rebuilt USING (user_id, coin)
JOIN counts USING (user_id, coin)
