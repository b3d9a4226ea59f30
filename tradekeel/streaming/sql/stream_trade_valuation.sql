FROM {{value_trades}}
