SELECT trade_time::DATE AS trade_date, nullif(user_id, '') AS user_id, nullif(coin, '') AS coin,
       nullif(side, '') AS side, quantity, trade_time
FROM raw_trades
