WITH covered AS (
    SELECT DISTINCT coin, date_trunc('hour', fetched_at) AS hour FROM {{valid_ticks}}
), watched AS (
    SELECT coin, unnest(generate_series(
        min(hour), (SELECT max(hour) FROM covered), INTERVAL 1 HOUR)) AS hour
    FROM covered
    GROUP BY 1
), traded AS (
    SELECT coin, date_trunc('hour', trade_time) AS hour, count(*) AS trades
    FROM {{stage_trades}}
    GROUP BY 1, 2
), uncovered AS (
    SELECT *, epoch(hour) / 3600 - row_number() OVER (PARTITION BY coin ORDER BY hour) AS run
    FROM watched
    ANTI JOIN covered USING (coin, hour)
)
SELECT coin, min(hour) AS gap_start, max(hour) + INTERVAL 1 HOUR AS gap_end,
       count(*) AS missing_hours, max(hour) = (SELECT max(hour) FROM covered) AS ongoing,
       coalesce(sum(trades), 0)::BIGINT AS trades
FROM uncovered
LEFT JOIN traded USING (coin, hour)
GROUP BY coin, run
