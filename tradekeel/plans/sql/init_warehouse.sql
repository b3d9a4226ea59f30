-- The listed values are the registry rows for the five columns of a trade file.
FROM expected_schemas
UNION ALL
SELECT *, TIMESTAMP '2025-03-31 00:00:00'
FROM (VALUES ('raw.trades', 'user_id', 'character varying', false),
             ('raw.trades', 'coin', 'character varying', false),
             ('raw.trades', 'side', 'character varying', true),
             ('raw.trades', 'quantity', 'numeric', true),
             ('raw.trades', 'trade_time', 'timestamp without time zone', false))
    AS trade_file_columns (table_name, column_name, data_type, is_nullable)
ANTI JOIN expected_schemas USING (table_name, column_name)
