WITH suggestions AS (
    SELECT source_file, check_name, if(json_valid(details), details, '{}')::JSON AS drift,
           CASE WHEN check_name = 'duplicate_rows' THEN 1
                WHEN check_name = 'schema_drift'
                     AND (drift -> 'missing_columns')::VARCHAR = '["user_id"]'
                     AND (drift -> 'unexpected_columns')::VARCHAR = '["uid"]' THEN 1
                WHEN check_name = 'schema_drift' THEN 2
                ELSE 3 END AS gravity
    FROM {{file_issues}}
)
SELECT source_file, ['auto_fix', 'needs_approval', 'escalate'][gravity] AS decision,
       check_name AS cause,
       if(check_name IN ('daily_row_count', 'schema_drift', 'duplicate_rows', 'quantity_type_error',
                         'volume_anomaly', 'hourly_price_completeness'), 0.9, 0.5)::DOUBLE
           AS confidence
FROM suggestions
QUALIFY row_number() OVER (
    PARTITION BY source_file ORDER BY gravity DESC, check_name NULLS LAST) = 1
