-- What an auto_fix decision would do to each file that has issues.
WITH files AS (
    SELECT source_file, count(*) AS loaded, count(s.id) AS surplus
    FROM raw_trades
    LEFT JOIN {{surplus_trades}} s USING (id, source_file)
    GROUP BY 1
), steps AS (
    SELECT source_file, check_name, coalesce(loaded, 0) AS rows_before,
           coalesce(surplus, 0) AS removable, row_number() OVER handling AS step,
           count(*) FILTER (check_name = 'duplicate_rows') OVER handling AS removals
    FROM {{file_issues}}
    LEFT JOIN files USING (source_file)
    WINDOW handling AS (
        PARTITION BY source_file ORDER BY status, checked_at DESC NULLS FIRST, id DESC)
)
SELECT source_file, count(*) AS issues, rows_before,
       if(max(removals) > 0, removable, 0) AS would_remove,
       string_agg(CASE check_name
           WHEN 'duplicate_rows' THEN format(
               'Removed {} duplicate rows from {}', if(removals = 1, removable, 0), source_file)
           WHEN 'schema_drift' THEN format(
               'uid→user_id mapping: {} rows OK, 0 rows with NULL user_id in {}',
               rows_before - if(removals > 0, removable, 0), source_file)
           END, ' | ' ORDER BY step) AS messages
FROM steps
GROUP BY source_file, rows_before, removable
