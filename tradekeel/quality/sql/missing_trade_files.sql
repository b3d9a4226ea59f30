WITH named AS (
    SELECT regexp_extract(source_file, '^trades_(\d{4}-\d\d-\d\d)_([A-Za-z0-9]+)\.csv$',
                          ['day', 'venue']) AS found
    FROM (SELECT source_file FROM raw_trades UNION SELECT source_file FROM trade_files)
), seen AS (
    SELECT found.venue, try_cast(found.day AS DATE) AS file_date
    FROM named
    WHERE file_date >= DATE '0001-01-01'
), owed AS (
    SELECT venue, unnest(generate_series(
        min(file_date), (SELECT max(file_date) FROM seen), INTERVAL 1 DAY))::DATE AS batch_date
    FROM seen
    GROUP BY 1
)
SELECT owed.venue, batch_date, file_date AS last_seen_date
FROM owed
ASOF JOIN seen ON seen.venue = owed.venue AND batch_date >= file_date
WHERE file_date != batch_date
