WITH staged AS (
    SELECT id
    FROM {{valid_ticks}}
    QUALIFY row_number() OVER (
        PARTITION BY coin, date_trunc('hour', fetched_at) ORDER BY fetched_at DESC, id DESC) = 1
), outliers AS (
    SELECT id FROM {{price_outliers}}
)
SELECT source, fetched_at::DATE AS price_date, count(*) AS ticks,
       count(*) FILTER (price_usd IS NULL OR price_usd <= 0) AS invalid_ticks,
       count(outliers.id) AS outlier_ticks, count(staged.id) AS staged_ticks
FROM raw_prices p
LEFT JOIN outliers ON outliers.id = p.id
LEFT JOIN staged ON staged.id = p.id
GROUP BY 1, 2
