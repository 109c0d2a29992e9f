WITH lines AS (
    SELECT bank_id, bank_order, t.parsed_date AS txn_date, b.digits_value AS balance,
        greatest(c.digits_value, -d.digits_value) AS bank_delta
    FROM bank_statement s
    LEFT JOIN date_texts t ON t.raw_text = s.txn_date
    LEFT JOIN money_texts b ON b.raw_text = s.balance
    LEFT JOIN money_texts c ON c.raw_text = s.credit
    LEFT JOIN money_texts d ON d.raw_text = s.debit
)
SELECT entry_id, bank_order, bank_id, unsigned_amount AS amount,
    CASE WHEN entry_type = 'income' THEN unsigned_amount
         WHEN entry_type <> 'income' THEN -unsigned_amount END AS ledger_delta,
    txn_date, bank_delta, balance, coalesce(txn_date, processed) AS provisional_date
FROM typed_entries LEFT JOIN lines USING (bank_id)
