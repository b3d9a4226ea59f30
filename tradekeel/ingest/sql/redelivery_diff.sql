WITH corrections AS (
    FROM {{latest_accepted_deliveries}} WHERE source_file IN (SELECT source_file FROM raw_trades)
), both_sides AS (
    SELECT *, 'old' AS state FROM raw_trades SEMI JOIN corrections USING (source_file)
    UNION ALL BY NAME
    SELECT *, 'new' AS state FROM {{parse_trade_rows}} SEMI JOIN corrections USING (delivery_id)
)
SELECT source_file, user_id, coin, side, quantity, trade_time,
       count(*) FILTER (state = 'old') AS old_count, count(*) FILTER (state = 'new') AS new_count
FROM both_sides
GROUP BY ALL
HAVING old_count != new_count
