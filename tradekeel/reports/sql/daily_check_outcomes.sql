WITH members AS (
    SELECT *, json_extract(if(json_valid(details), details, '{}'), CASE
                  WHEN check_name IN ('daily_row_count', 'hourly_price_completeness')
                      THEN '$.rows_loaded'
                  WHEN check_name IN ('duplicate_rows', 'volume_anomaly') THEN '$.ratio'
                  WHEN check_name = 'quantity_type_error' THEN '$.bad_rows' END) AS found,
           if(json_type(found) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(found AS DOUBLE), NULL)
               AS measurement
    FROM dq_check_results
    WHERE checked_at IS NOT NULL AND check_name IS NOT NULL
)
SELECT checked_at::DATE AS check_date, check_name, count(*) AS results,
       count(*) FILTER (status = 'pass') AS passed, count(*) FILTER (status = 'warning') AS warned,
       count(*) FILTER (status = 'fail') AS failed, failed / results AS fail_rate,
       count(measurement) AS measured, avg(measurement) AS mean_measurement,
       max(measurement) AS max_measurement
FROM members
GROUP BY 1, 2
