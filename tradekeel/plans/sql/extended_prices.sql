FROM raw_prices
UNION ALL BY NAME
SELECT * EXCLUDE (fetch_id),
       (SELECT coalesce(max(id), 0) FROM raw_prices)
           + row_number() OVER (ORDER BY fetch_id, coin) AS id
FROM {{normalize_price_payloads}}
