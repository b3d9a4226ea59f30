SELECT delivery_id, line_no, user_id, coin, side,
       if(regexp_full_match(b.quantity, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
          try_cast(b.quantity AS DECIMAL(24, 8)), NULL) AS quantity,
       b.quantity AS raw_quantity,
       if(regexp_full_match(b.trade_time,
                            '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
              AND b.trade_time NOT LIKE '0000%',
          try_cast(b.trade_time AS TIMESTAMP), NULL) AS trade_time,
       source_file, delivered_at AS ingested_at
FROM {{bound_lines}} b
