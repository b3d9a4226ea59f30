WITH days AS (
    SELECT checked_at::DATE AS check_date, 'trades_' || check_date AS stem,
           count(*) FILTER (status = 'fail') AS failures,
           count(*) FILTER (status = 'warning') AS warnings,
           bool_or(check_name = 'duplicate_rows') AS has_repeats
    FROM dq_check_results
    WHERE status IN ('fail', 'warning') AND checked_at IS NOT NULL
    GROUP BY 1
), answers AS (
    SELECT r.batch_date AS check_date, decision, confidence
    FROM agent_replies r
    JOIN {{parse_agent_decisions}} USING (reply_id)
    QUALIFY row_number() OVER (
        PARTITION BY r.batch_date ORDER BY replied_at DESC, reply_id DESC) = 1
), files AS (
    SELECT t.source_file AS name, count(*) AS held, count(s.id) AS surplus
    FROM raw_trades t
    LEFT JOIN {{surplus_trades}} s ON s.id = t.id
    GROUP BY 1
), sizes AS (
    SELECT check_date, coalesce(sum(held), 0)::BIGINT AS held,
           coalesce(sum(surplus), 0)::BIGINT AS surplus
    FROM days
    LEFT JOIN files ON name = stem || '.csv' OR starts_with(name, stem || '_')
    GROUP BY 1
)
SELECT check_date, stem || '.csv' AS source_file, failures, warnings,
       coalesce(a.decision, 'escalate') AS decision, coalesce(a.confidence, 0.3) AS confidence,
       if(a.decision = 'auto_fix' AND has_repeats, surplus, 0) AS rows_removed,
       held - rows_removed AS rows_left
FROM days
JOIN sizes USING (check_date)
LEFT JOIN answers a USING (check_date)
