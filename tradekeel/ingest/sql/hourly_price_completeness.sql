SELECT fetch_id, f.fetched_at, f.source, count(coin) AS rows_loaded, 4::BIGINT AS expected,
       CASE rows_loaded WHEN 4 THEN 'pass' WHEN 0 THEN 'fail' ELSE 'warning' END AS status
FROM (SELECT DISTINCT * FROM price_payloads) f
LEFT JOIN {{normalize_price_payloads}} USING (fetch_id)
GROUP BY 1, 2, 3
