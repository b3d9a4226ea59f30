WITH trades AS (
    SELECT delivery_id, count(*) AS copies, sum(quantity) AS total,
           count(*) FILTER (quantity IS NULL AND raw_quantity IS NOT NULL) AS unreadable
    FROM {{parse_trade_rows}}
    GROUP BY delivery_id, user_id, coin, side, quantity, trade_time
)
SELECT source_file, delivery_id, coalesce(sum(copies), 0)::BIGINT AS rows_loaded,
       sum(total)::DECIMAL(34, 8) AS total_quantity,
       count(*) FILTER (copies > 1) AS duplicate_groups,
       coalesce(sum(unreadable), 0)::BIGINT AS bad_quantities, status = 'pass' AS header_ok
FROM {{check_schema_drift}}
SEMI JOIN {{latest_accepted_deliveries}} USING (delivery_id)
LEFT JOIN trades USING (delivery_id)
GROUP BY source_file, delivery_id, status
