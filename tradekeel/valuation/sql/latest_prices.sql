SELECT coin, price_usd AS current_price_usd, fetched_at, source,
       (epoch_us(max(fetched_at) OVER ()) - epoch_us(fetched_at)) / 1e6 AS age_seconds
FROM {{valid_ticks}}
QUALIFY row_number() OVER (PARTITION BY coin ORDER BY fetched_at DESC, id DESC) = 1
