FROM raw_trades
ANTI JOIN {{surplus_trades}} USING (id)
