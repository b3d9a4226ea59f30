SELECT delivery_id, line_no, source_file, user_id, coin, side, quantity, trade_time
FROM {{bound_lines}}
