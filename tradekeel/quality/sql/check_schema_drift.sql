SELECT delivery_id, source_file,
       list_sort(list_filter(expected, lambda name: name NOT IN header)) AS missing_columns,
       list_sort(list_distinct(list_filter(header, lambda name: name NOT IN expected)))
           AS unexpected_columns,
       if(missing_columns = [] AND unexpected_columns = [], 'pass', 'fail') AS status
FROM (SELECT *, ['user_id', 'coin', 'side', 'quantity', 'trade_time'] AS expected
      FROM {{delivery_headers}})
