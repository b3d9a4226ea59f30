WITH quotes AS (
    SELECT fetch_id, unnest(['BTC', 'ETH', 'USDT', 'SOL']) AS coin,
           unnest(json_extract(if(json_valid(payload), payload, '{}'),
               ['$.bitcoin.usd', '$.ethereum.usd', '$.tether.usd', '$.solana.usd'])) AS usd,
           fetched_at, source
    FROM (SELECT DISTINCT * FROM price_payloads)
)
SELECT fetch_id, coin, try_cast(usd::VARCHAR AS DECIMAL(24, 8)) AS price_usd, fetched_at, source
FROM quotes
WHERE json_type(usd) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND price_usd > 0
