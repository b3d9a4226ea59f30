-- Each trade covers a stretch of its side's running quantity; overlapping stretches are paired.
WITH lots AS (
    SELECT trade_id, user_id, coin, side, quantity, price_usd,
           (sum(quantity) OVER (PARTITION BY user_id, coin, side ORDER BY trade_time, trade_id))
               ::DECIMAL(34, 8) AS reaches
    FROM {{backfill_price_gaps}}
    WHERE side IN ('buy', 'sell') AND price_usd IS NOT NULL
), pairs AS (
    SELECT b.user_id, b.coin, s.price_usd - b.price_usd AS margin,
           least(b.reaches, s.reaches)
               - greatest(b.reaches - b.quantity, s.reaches - s.quantity) AS paired
    FROM (FROM lots WHERE side = 'buy') b
    JOIN (FROM lots WHERE side = 'sell') s
        ON s.user_id = b.user_id AND s.coin = b.coin
       AND b.reaches - b.quantity < s.reaches AND s.reaches - s.quantity < b.reaches
), closed AS (
    SELECT user_id, coin, sum(paired) AS paired, sum(paired * margin) AS gain
    FROM pairs
    GROUP BY 1, 2
), net AS (
    SELECT user_id, coin, sum(if(side = 'buy', quantity, -quantity)) AS held,
           sum(if(side = 'buy', quantity, -quantity) * price_usd) AS cost
    FROM lots
    GROUP BY 1, 2
)
SELECT user_id, coin, coalesce(paired, 0)::DECIMAL(34, 8) AS matched_quantity,
       coalesce(gain, 0)::DECIMAL(38, 16) AS realized_gain_usd,
       held::DECIMAL(34, 8) AS open_quantity,
       (cost + coalesce(gain, 0))::DECIMAL(38, 16) AS open_cost_usd
FROM net
LEFT JOIN closed USING (user_id, coin)
