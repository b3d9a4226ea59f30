WITH known_trades AS (
    FROM raw_trades
    WHERE trade_time <= TIMESTAMP '2025-03-27 08:00:00'
      AND ingested_at <= TIMESTAMP '2025-03-27 08:00:00'
), known_prices AS (
    FROM raw_prices WHERE fetched_at <= TIMESTAMP '2025-03-27 08:00:00'
)
SELECT * REPLACE (TIMESTAMP '2025-03-27 08:00:00' AS calculated_at)
FROM (WITH raw_trades AS (FROM known_trades), raw_prices AS (FROM known_prices)
      FROM {{portfolio_value}})
