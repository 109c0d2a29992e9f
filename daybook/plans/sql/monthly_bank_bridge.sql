WITH items (day, kind, amount) AS (
    SELECT txn_date,
        CASE WHEN bank_id IS NULL THEN 'unlinked'
             WHEN bank_id IN (SELECT bank_id FROM cash_book) THEN 'linked' ELSE 'unknown' END,
        coalesce(account_gain, 0)
    FROM typed_bank_statement
    UNION ALL SELECT payment_date, 'book', coalesce(delta, 0)
    FROM annual_ledger WHERE bank_id IS NOT NULL
)
SELECT date_trunc('month', day)::DATE AS month_start,
    sum(if(kind <> 'book', amount, 0)) AS bank_movement,
    sum(if(kind = 'unlinked', amount, 0)) AS unlinked,
    sum(if(kind = 'unknown', amount, 0)) AS unknown_id,
    sum(if(kind = 'linked', amount, 0)) AS linked,
    sum(if(kind = 'book', amount, 0)) AS book_payments,
    linked - book_payments AS unexplained
FROM items
WHERE day IS NOT NULL
GROUP BY month_start
