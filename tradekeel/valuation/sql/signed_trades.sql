SELECT *, CASE side WHEN 'buy' THEN quantity WHEN 'sell' THEN -quantity ELSE 0 END AS moved
FROM {{stage_trades}}
