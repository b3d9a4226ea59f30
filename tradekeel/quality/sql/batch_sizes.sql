SELECT source_file, max(ingested_at) AS ingested_at, count(*) AS rows_loaded
FROM raw_trades
WHERE source_file IS NOT NULL
GROUP BY 1
