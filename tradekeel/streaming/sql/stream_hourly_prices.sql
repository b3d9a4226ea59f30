SELECT coin, date_trunc('hour', fetched_at) AS hour_start, price_usd, fetched_at, fetch_id
FROM {{normalize_price_payloads}}
QUALIFY row_number() OVER (
    PARTITION BY coin, hour_start ORDER BY fetched_at DESC, fetch_id DESC) = 1
