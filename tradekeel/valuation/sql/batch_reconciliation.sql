SELECT r.source_file, count(*) AS raw_rows,
       count(*) FILTER (r.quantity IS NULL AND r.raw_quantity IS NULL) AS no_quantity,
       count(*) FILTER (r.quantity IS NULL AND r.raw_quantity IS NOT NULL) AS unreadable,
       count(*) FILTER (r.quantity <= 0) AS not_positive,
       count(v.price_usd) AS priced,
       count(v.trade_id) - count(v.price_usd) AS unpriced,
       coalesce(sum(v.trade_value_usd), 0)::DECIMAL(38, 16) AS value_usd
FROM raw_trades r
LEFT JOIN {{value_trades}} v ON v.trade_id = r.id
WHERE r.source_file IS NOT NULL
GROUP BY 1
