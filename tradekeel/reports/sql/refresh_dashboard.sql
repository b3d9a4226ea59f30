WITH actions AS (
    FROM agent_actions ORDER BY decided_at DESC NULLS FIRST, id DESC LIMIT 200
), checks AS (
    FROM dq_check_results ORDER BY checked_at DESC NULLS FIRST, id DESC LIMIT 500
)
SELECT 'kpi' AS panel, unnest(['runs', 'auto_fixed', 'escalated', 'avg_confidence']) AS label,
       '' AS detail,
       unnest([count(*), count(*) FILTER (decision = 'auto_fix'),
               count(*) FILTER (decision = 'escalate'), avg(confidence_score)]) AS figure
FROM actions
UNION ALL
SELECT 'kpi', unnest(['failures', 'check_dates']), '',
       unnest([count(*) FILTER (status = 'fail'), count(DISTINCT checked_at::DATE)])
FROM checks
UNION ALL
SELECT 'decisions', decision, '', count(*) FROM actions WHERE decision IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'checks', check_name, status, count(*)
FROM checks
WHERE check_name IS NOT NULL AND status IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 'daily_failures', check_name, checked_at::DATE::VARCHAR, count(*)
FROM checks
WHERE status = 'fail' AND check_name IS NOT NULL AND checked_at IS NOT NULL
  AND (SELECT count(DISTINCT checked_at::DATE) FROM checks) >= 2
GROUP BY ALL
