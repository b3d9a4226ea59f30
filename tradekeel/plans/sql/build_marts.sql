WITH cells AS (
    SELECT 'stage_trades' AS model, *
    FROM (SELECT COLUMNS(['id', 'user_id', 'coin', 'side', 'quantity', 'trade_time'])::VARCHAR
          FROM {{stage_trades}})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stage_hourly_prices', *
    FROM (SELECT COLUMNS(['coin', 'price_usd', 'fetched_at'])::VARCHAR FROM {{stage_hourly_prices}})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'value_trades', *
    FROM (SELECT COLUMNS(['trade_id', 'user_id', 'coin', 'quantity', 'trade_time'])::VARCHAR
          FROM {{value_trades}})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'portfolio_value', *
    FROM (SELECT user_id, coin FROM {{portfolio_value}})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), rules AS (
    SELECT model, unnest(tested) AS column_name, assertion, allowed
    FROM (VALUES
        ('stage_trades', 'not_null',
         ['id', 'user_id', 'coin', 'side', 'quantity', 'trade_time'], NULL),
        ('stage_trades', 'unique', ['id'], NULL),
        ('stage_trades', 'accepted_values', ['coin'], ['BTC', 'ETH', 'USDT', 'SOL']),
        ('stage_trades', 'accepted_values', ['side'], ['buy', 'sell']),
        ('stage_hourly_prices', 'not_null', ['coin', 'price_usd', 'fetched_at'], NULL),
        ('value_trades', 'not_null',
         ['trade_id', 'user_id', 'coin', 'quantity', 'trade_time'], NULL),
        ('value_trades', 'unique', ['trade_id'], NULL),
        ('portfolio_value', 'not_null', ['user_id', 'coin'], NULL)
    ) AS listed (model, assertion, tested, allowed)
)
SELECT model, column_name, assertion,
       coalesce(sum(CASE assertion
           WHEN 'not_null' THEN if(cell IS NULL, times, 0)
           WHEN 'unique' THEN (cell IS NOT NULL AND times > 1)::INT
           ELSE (cell NOT IN allowed)::INT END), 0)::BIGINT AS failures,
       if(failures = 0, 'pass', 'fail') AS status, coalesce(sum(times), 0)::BIGINT AS model_rows
FROM rules
LEFT JOIN (SELECT *, count(*) AS times FROM cells GROUP BY ALL) USING (model, column_name)
GROUP BY 1, 2, 3
