SELECT coin, fetched_at, price_usd, source
FROM {{valid_ticks}}
QUALIFY row_number() OVER (
    PARTITION BY coin, date_trunc('hour', fetched_at) ORDER BY fetched_at DESC, id DESC) = 1
