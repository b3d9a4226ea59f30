-- Each live table is checked by letting it and its registry entry stand in for the trade table's.
WITH registry AS MATERIALIZED (FROM expected_schemas),
live AS (
    SELECT 'raw.trades' AS table_name, * FROM {{check_trade_table_schema}}
    UNION ALL (
        WITH raw_trades AS (FROM raw_prices), name AS (SELECT 'raw.crypto_prices' AS chosen)
        FROM {{named_table_schema}})
    UNION ALL (
        WITH raw_trades AS (FROM dq_check_results),
             name AS (SELECT 'monitoring.dq_check_results' AS chosen)
        FROM {{named_table_schema}})
    UNION ALL (
        WITH raw_trades AS (FROM agent_actions),
             name AS (SELECT 'monitoring.agent_actions' AS chosen)
        FROM {{named_table_schema}})
    UNION ALL (
        WITH raw_trades AS (FROM registry), name AS (SELECT 'monitoring.expected_schemas' AS chosen)
        FROM {{named_table_schema}})
)
FROM live
UNION ALL BY NAME
SELECT table_name, column_name, data_type AS expected_type, 'missing' AS finding
FROM registry
ANTI JOIN live USING (table_name)
