WITH incomplete AS (
    SELECT *, fetched_at - lag(fetched_at) OVER (PARTITION BY source ORDER BY fetched_at)
                  > INTERVAL 90 MINUTE AS after_break
    FROM {{hourly_price_completeness}}
    WHERE rows_loaded < 4 AND source IS NOT NULL
)
SELECT source, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS fetches,
       count(*) FILTER (rows_loaded = 0) AS empty_fetches
FROM (SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY source ORDER BY fetched_at)
                    AS outage
      FROM incomplete)
GROUP BY source, outage
