WITH reloaded AS MATERIALIZED {{reloaded_trades}},
extended AS MATERIALIZED {{extended_prices}},
renamed AS (
    SELECT source_file
    FROM {{check_schema_drift}}
    SEMI JOIN {{latest_accepted_deliveries}} USING (delivery_id)
    WHERE missing_columns = ['user_id'] AND unexpected_columns = ['uid']
), safe_to_fix AS (
    SELECT source_file
    FROM {{ingest_trade_files}}
    GROUP BY 1
    HAVING bool_and(status = 'pass' OR check_name = 'duplicate_rows'
                    OR (check_name = 'schema_drift' AND source_file IN (FROM renamed)))
), repaired AS MATERIALIZED (
    FROM reloaded
    ANTI JOIN (WITH raw_trades AS (FROM reloaded SEMI JOIN safe_to_fix USING (source_file))
               FROM {{surplus_trades}}) USING (id)
)
SELECT * REPLACE (TIMESTAMP '2025-04-15 08:00:00' AS calculated_at)
FROM (WITH raw_trades AS (FROM repaired), raw_prices AS (FROM extended) FROM {{portfolio_value}})
