SELECT entry_id, bank_id, description, counterparty, category, pay_method, delta, paid,
    accounting_date, processed_date, payment_date
FROM dated_entries
