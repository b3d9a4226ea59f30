WITH RECURSIVE held AS (
    SELECT DISTINCT source_file, (user_id, coin, side, quantity, trade_time) AS trade
    FROM raw_trades
    WHERE source_file IS NOT NULL AND quantity IS NOT NULL
), links AS (
    SELECT DISTINCT a.source_file AS one, b.source_file AS other
    FROM held a
    JOIN held b ON a.trade IS NOT DISTINCT FROM b.trade
), reached AS (
    SELECT DISTINCT source_file, source_file AS member
    FROM raw_trades
    WHERE source_file IS NOT NULL
    UNION
    SELECT source_file, other FROM reached JOIN links ON one = member
)
SELECT source_file, min(member) AS cluster_file, count(*) AS cluster_size
FROM reached
GROUP BY 1
