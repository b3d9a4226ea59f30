SELECT *
FROM trade_files
WHERE delivery_id IN (SELECT delivery_id FROM {{validate_deliveries}} WHERE accepted)
QUALIFY row_number() OVER (
    PARTITION BY source_file ORDER BY delivered_at DESC, delivery_id DESC) = 1
