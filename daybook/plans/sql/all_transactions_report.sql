SELECT row_number() OVER (ORDER BY accounting_date, processed_date, payment_date, entry_id)
        AS line_no,
    entry_id, bank_id, description, counterparty, category, pay_method,
    payment_date, accounting_date, processed_date, delta AS amount,
    CASE WHEN paid THEN 'paid' ELSE 'unpaid' END AS status_at_end
FROM annual_ledger
WHERE accounting_date > DATE '2015-01-01'
