WITH judged AS (
    SELECT delivery_id, line_no, user_id IS NULL AS no_user, coin IS NULL AS no_coin,
           trade_time IS NULL AS no_time,
           length(user_id) > 50 OR length(coin) > 20 OR length(side) > 10 AS overlong,
           no_user OR no_coin OR no_time OR overlong AS bad
    FROM {{parse_trade_rows}}
)
SELECT delivery_id, source_file, count(line_no) AS data_rows,
       count(*) FILTER (no_user) AS null_user, count(*) FILTER (no_coin) AS null_coin,
       count(*) FILTER (no_time) AS bad_time, count(*) FILTER (overlong) AS too_long,
       count(*) FILTER (bad) AS bad_rows, min(line_no) FILTER (bad) AS first_bad_line,
       bad_rows = 0 AS accepted
FROM trade_files
LEFT JOIN judged USING (delivery_id)
GROUP BY 1, 2
