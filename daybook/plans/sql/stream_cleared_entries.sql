SELECT bank_id, entry_id, bank_order, processed, txn_date,
    (txn_date - processed)::INT AS clearing_days, delta, account_gain
FROM typed_entries JOIN typed_bank_statement USING (bank_id)
WHERE clearing_days BETWEEN -30 AND 60
