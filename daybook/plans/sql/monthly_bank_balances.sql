WITH months AS (
    SELECT unnest(generate_series(DATE '2013-07-01', DATE '2017-07-01', INTERVAL 1 MONTH))::DATE
        AS as_of
)
SELECT as_of, txn_date, balance
FROM months LEFT JOIN typed_bank_statement ON txn_date < as_of AND balance IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY as_of ORDER BY txn_date DESC, bank_order DESC) = 1
