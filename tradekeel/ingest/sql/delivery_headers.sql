SELECT f.*, coalesce(h.fields, []) AS header
FROM trade_files f
LEFT JOIN (FROM {{split_lines}} WHERE is_header) h USING (delivery_id)
