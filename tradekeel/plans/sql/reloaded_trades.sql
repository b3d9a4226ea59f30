SELECT *
FROM raw_trades
ANTI JOIN {{latest_accepted_deliveries}} USING (source_file)
UNION ALL BY NAME
SELECT * EXCLUDE (delivery_id, line_no),
       (SELECT coalesce(max(id), 0) FROM raw_trades)
           + row_number() OVER (ORDER BY delivery_id, line_no) AS id
FROM {{parse_trade_rows}}
SEMI JOIN {{latest_accepted_deliveries}} USING (delivery_id)
