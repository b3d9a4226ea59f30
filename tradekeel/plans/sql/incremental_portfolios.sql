WITH reloaded AS MATERIALIZED {{reloaded_trades}},
rebuilt AS (WITH raw_trades AS (FROM reloaded) FROM {{portfolio_value}})
SELECT user_id, coin,
       CASE WHEN stored.calculated_at IS NULL THEN 'insert'
            WHEN rebuilt.calculated_at IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       stored.net_quantity AS old_net_quantity, rebuilt.net_quantity, rebuilt.net_cost_usd,
       rebuilt.position_value_usd
FROM {{portfolio_value}} stored
FULL JOIN rebuilt USING (user_id, coin)
WHERE stored.net_quantity IS DISTINCT FROM rebuilt.net_quantity
   OR stored.net_cost_usd IS DISTINCT FROM rebuilt.net_cost_usd
