SELECT coalesce(p.decision, 'no_action') AS policy_decision, a.decision, count(*) AS actions,
       actions / sum(actions) OVER (PARTITION BY policy_decision) AS share,
       avg(confidence_score) AS mean_confidence
FROM agent_actions a
LEFT JOIN {{triage_incidents}} p USING (source_file)
WHERE source_file IS NOT NULL AND a.decision IS NOT NULL
GROUP BY 1, 2
