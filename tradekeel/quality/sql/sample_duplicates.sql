SELECT source_file,
       (row_number() OVER (
           PARTITION BY source_file
           ORDER BY user_id, coin, side NULLS FIRST, quantity NULLS FIRST, trade_time
       ))::INT AS place,
       user_id, coin, side, quantity, trade_time, copies AS cnt
FROM {{duplicate_groups}}
QUALIFY place <= 5
