FROM {{hourly_price_completeness}}
