SELECT id, upper(trim(coin, ' ')) AS coin, price_usd, fetched_at, source
FROM raw_prices
WHERE price_usd > 0
