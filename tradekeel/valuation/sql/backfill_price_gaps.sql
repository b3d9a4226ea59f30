SELECT t.id AS trade_id, t.user_id, t.coin, t.side, t.quantity, t.trade_time, p.price_usd,
       try(t.quantity * p.price_usd) AS trade_value_usd, p.fetched_at AS price_fetched_at,
       abs(epoch_us(p.fetched_at) - epoch_us(t.trade_time)) / 1e6 AS price_lag_seconds,
       CASE WHEN price_lag_seconds <= 900 THEN 'standard'
            WHEN price_lag_seconds > 900 THEN 'backfilled'
            ELSE 'escalate' END AS price_match
FROM {{stage_trades}} t
LEFT JOIN {{stage_hourly_prices}} p
    ON p.coin = t.coin AND abs(epoch_us(p.fetched_at) - epoch_us(t.trade_time)) <= 3600000000
QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY price_lag_seconds, p.fetched_at) = 1
