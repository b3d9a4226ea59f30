WITH expected_schemas AS (
    SELECT * REPLACE ('raw.trades' AS table_name) FROM registry WHERE table_name = (FROM name)
)
SELECT (FROM name) AS table_name, * FROM {{check_trade_table_schema}}
