WITH latest AS (
    SELECT id AS action_id, source_file, verdict
    FROM {{action_verdicts}}
    QUALIFY row_number() OVER (
        PARTITION BY source_file ORDER BY decided_at DESC NULLS LAST, id DESC) = 1
), repairs AS (
    SELECT id, proposed_quantity, action_id
    FROM {{recover_unit_quantities}}
    JOIN latest USING (source_file)
    WHERE outcome = 'recovered' AND verdict = 'approved'
)
SELECT t.* REPLACE (coalesce(proposed_quantity, quantity) AS quantity), action_id
FROM raw_trades t
LEFT JOIN repairs r ON r.id = t.id
