SELECT source_file, count(*) FILTER (quantity IS NULL AND raw_quantity IS NOT NULL) AS bad_rows,
       if(bad_rows > 0, 'fail', 'pass') AS status
FROM raw_trades
WHERE source_file IS NOT NULL
GROUP BY 1
