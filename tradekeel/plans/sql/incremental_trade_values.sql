WITH extended AS MATERIALIZED {{extended_prices}},
rebuilt AS (WITH raw_prices AS (FROM extended) FROM {{value_trades}})
SELECT trade_id,
       CASE WHEN stored.price_usd IS NULL THEN 'priced'
            WHEN rebuilt.price_usd IS NULL THEN 'unpriced'
            ELSE 'repriced' END AS change_type,
       stored.price_usd AS old_price_usd, rebuilt.price_usd, rebuilt.price_fetched_at,
       rebuilt.trade_value_usd
FROM {{value_trades}} stored
JOIN rebuilt USING (trade_id)
WHERE stored.price_usd IS DISTINCT FROM rebuilt.price_usd
   OR stored.price_fetched_at IS DISTINCT FROM rebuilt.price_fetched_at
