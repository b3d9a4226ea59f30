SELECT delivery_id, h.source_file, list_contains(header, 'uid') AS has_uid,
       count(line_no) FILTER (own_user_id != '') AS from_user_id,
       count(line_no) FILTER (coalesce(own_user_id, '') = '' AND uid IS NOT NULL) AS from_uid,
       count(line_no) FILTER (coalesce(own_user_id, '') = '' AND uid IS NULL) AS null_user
FROM {{delivery_headers}} h
LEFT JOIN {{bound_lines}} USING (delivery_id)
GROUP BY 1, 2, 3
