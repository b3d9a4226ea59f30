WITH parts AS (
    SELECT *, regexp_extract(
        raw_quantity, '^ *([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?) +([A-Za-z]+) *$',
        ['digits', 'unit']) AS found
    FROM raw_trades
    WHERE quantity IS NULL AND raw_quantity IS NOT NULL
)
SELECT id, source_file, raw_quantity,
       CASE WHEN try_cast(found.digits AS DECIMAL(24, 8)) IS NULL THEN 'unreadable'
            WHEN upper(found.unit) = upper(trim(coin, ' ')) THEN 'recovered'
            ELSE 'wrong_unit' END AS outcome,
       if(outcome = 'recovered', try_cast(found.digits AS DECIMAL(24, 8)), NULL)
           AS proposed_quantity
FROM parts
