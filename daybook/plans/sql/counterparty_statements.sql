WITH entries AS (
    SELECT * FROM annual_ledger
    WHERE counterparty IS NOT NULL AND delta IS NOT NULL AND accounting_date IS NOT NULL
), movements (counterparty, entry_id, movement, movement_date, amount) AS (
    SELECT counterparty, entry_id, 'accrued', accounting_date, delta FROM entries
    UNION ALL SELECT counterparty, entry_id, 'settled', payment_date, -delta FROM entries
        WHERE payment_date IS NOT NULL
)
SELECT counterparty, row_number() OVER account AS line_no, entry_id, movement, movement_date,
    amount, sum(amount) OVER account AS outstanding
FROM movements
WINDOW account AS (PARTITION BY counterparty ORDER BY movement_date, entry_id, movement)
