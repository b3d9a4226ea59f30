SELECT delivery_id, line_no, line, source_file, delivered_at, named[1] AS own_user_id,
       named[2] AS uid, coalesce(nullif(named[1], ''), named[2]) AS user_id, named[3] AS coin,
       named[4] AS side, named[5] AS quantity, named[6] AS trade_time
FROM (
    SELECT *, list_transform(
        ['user_id', 'uid', 'coin', 'side', 'quantity', 'trade_time'],
        lambda name: fields[len(header) + 1 - list_position(list_reverse(header), name)]) AS named
    FROM {{split_lines}}
    JOIN {{delivery_headers}} USING (delivery_id)
    WHERE NOT is_header AND line != ''
)
