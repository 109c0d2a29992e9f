WITH two_date AS (
    SELECT entry_id, sum(ledger_delta) AS two_date_delta FROM entry_bank_lines GROUP BY entry_id
)
SELECT entry_id, delta, two_date_delta, accounting_date, incurred, payment_date, transferred,
    delta IS DISTINCT FROM two_date_delta AS value_differs,
    accounting_date IS DISTINCT FROM incurred AS incurred_differs,
    payment_date IS DISTINCT FROM transferred AS transfer_differs
FROM annual_ledger
JOIN two_date USING (entry_id)
JOIN (SELECT DISTINCT entry_id, incurred, transferred FROM transfer_ledger) USING (entry_id)
WHERE value_differs OR incurred_differs OR transfer_differs
