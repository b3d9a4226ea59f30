WITH live AS (
    SELECT column_name, (row_number() OVER ())::INT AS ordinal_position,
           CASE WHEN column_type = 'VARCHAR' THEN 'character varying'
                WHEN column_type LIKE 'DECIMAL%' THEN 'numeric'
                WHEN column_type = 'TIMESTAMP' THEN 'timestamp without time zone'
                ELSE lower(column_type) END AS actual_type
    FROM (DESCRIBE raw_trades)
), null_counts AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM raw_trades)
    ON COLUMNS(*) INTO NAME column_name VALUE null_rows
)
SELECT column_name, ordinal_position, actual_type, data_type AS expected_type,
       CASE WHEN actual_type IS NULL THEN 'missing'
            WHEN data_type = actual_type THEN 'ok'
            WHEN data_type != actual_type THEN 'type_mismatch'
            WHEN column_name IN ('id', 'raw_quantity', 'source_file', 'ingested_at') THEN 'internal'
            ELSE 'extra' END AS finding,
       if(NOT is_nullable, null_rows, NULL) AS null_violations
FROM (FROM live JOIN null_counts USING (column_name))
FULL JOIN (FROM expected_schemas WHERE table_name = 'raw.trades') USING (column_name)
