SELECT delivery_id, line_no, line,
       line_no = min(line_no) OVER (PARTITION BY delivery_id) AS is_header,
       if(line = '', [], list_transform(
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?)?[^,]*'),
           lambda field: if(
               field[2] = '"',
               replace(regexp_extract(field, '^,"((?:[^"]|"")*)', 1), '""', '"')
                   || regexp_replace(field, '^,"(?:[^"]|"")*"?', ''),
               field[2:]))) AS fields
FROM trade_file_lines
