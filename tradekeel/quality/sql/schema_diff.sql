SELECT table_name, column_name,
       CASE WHEN c.data_type IS NULL THEN 'missing'
            WHEN e.data_type IS NULL THEN 'extra'
            ELSE 'type_mismatch' END AS finding,
       e.data_type AS expected_type, c.data_type AS actual_type
FROM catalog_columns c
FULL JOIN expected_schemas e USING (table_name, column_name)
WHERE c.data_type IS DISTINCT FROM e.data_type
  AND NOT (e.data_type IS NULL
           AND column_name IN ('id', 'raw_quantity', 'source_file', 'ingested_at'))
