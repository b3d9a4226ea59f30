WITH ordered AS (
    SELECT *, split_part(source_file, '_', -1) AS origin,
           row_number() OVER history - row_number() OVER (
               PARTITION BY origin, check_name, status = 'pass' ORDER BY checked_at, id) AS run,
           lead(checked_at) OVER history AS next_at
    FROM dq_check_results
    WHERE status IN ('pass', 'warning', 'fail')
      AND source_file IS NOT NULL AND check_name IS NOT NULL AND checked_at IS NOT NULL
    WINDOW history AS (PARTITION BY origin, check_name ORDER BY checked_at, id)
)
SELECT first(id ORDER BY checked_at, id) AS first_id, origin, check_name,
       min(checked_at) AS started_at, count(*) AS results,
       count(*) FILTER (status = 'fail') AS failures,
       last(next_at ORDER BY checked_at, id) AS recovered_at,
       (epoch_us(recovered_at) - epoch_us(started_at)) / 1e6 AS recovery_seconds
FROM ordered
WHERE status != 'pass'
GROUP BY origin, check_name, run
