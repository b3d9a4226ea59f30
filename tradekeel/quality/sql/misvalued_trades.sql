SELECT trade_id, user_id, t.coin, price_fetched_at, t.price_usd, median_price_usd, trade_value_usd,
       try(quantity * median_price_usd) AS value_at_median_usd
FROM {{value_trades}} t
JOIN {{price_outliers}} o ON o.staged AND o.coin = t.coin AND o.fetched_at = t.price_fetched_at
