WITH ranked AS (
    SELECT *, fetched_at::DATE AS price_date,
           row_number() OVER (PARTITION BY coin, price_date ORDER BY price_usd) AS place,
           count(*) OVER (PARTITION BY coin, price_date) AS ticks,
           row_number() OVER (PARTITION BY coin, date_trunc('hour', fetched_at)
                              ORDER BY fetched_at DESC, id DESC) = 1 AS staged
    FROM {{valid_ticks}}
)
SELECT id, coin, fetched_at, price_usd, median_price_usd, staged
FROM ranked
JOIN (SELECT coin, price_date, price_usd AS median_price_usd
      FROM ranked
      WHERE place = ceil(ticks / 2)) USING (coin, price_date)
WHERE price_usd > 2 * median_price_usd OR 2 * price_usd < median_price_usd
