SELECT coin,
       (row_number() OVER (PARTITION BY coin ORDER BY net_quantity DESC, user_id))::INT AS place,
       user_id, net_quantity,
       net_quantity::DOUBLE / (sum(net_quantity) OVER (PARTITION BY coin))::DOUBLE AS share
FROM (SELECT user_id, coin, sum(moved)::DECIMAL(34, 8) AS net_quantity
      FROM {{signed_trades}}
      GROUP BY 1, 2)
WHERE net_quantity > 0
QUALIFY place <= 10
