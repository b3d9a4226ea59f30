SELECT decision, least(floor(confidence_score * 10), 9)::INT AS band, count(*) AS actions,
       count(verdict) AS reviewed, count(*) FILTER (verdict = 'approved') AS approved,
       approved / nullif(reviewed, 0) AS approval_rate, avg(confidence_score) AS mean_confidence
FROM {{action_verdicts}}
WHERE decision IS NOT NULL AND confidence_score BETWEEN 0 AND 1
GROUP BY 1, 2
