WITH staged AS {{stage_trades}}
SELECT id, 'side' AS column_name, if(side IS NULL, 'not_null', 'accepted_values') AS assertion,
       side AS bad_value, source_file
FROM staged
WHERE side IS NULL OR side NOT IN ('buy', 'sell')
UNION ALL
SELECT id, 'coin', 'accepted_values', coin, source_file
FROM staged
WHERE coin NOT IN ('BTC', 'ETH', 'USDT', 'SOL')
