SELECT entry_id, accounting_date, processed_date, payment_date, delta AS amount, bank_id,
    description, counterparty, category, pay_method, accounted, transferred, processed, paid
FROM entry_timing
WHERE accounted <> transferred AND (accounting_date > DATE '2015-01-01' OR bank_id IS NOT NULL)
