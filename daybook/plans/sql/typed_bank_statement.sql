SELECT bank_order, bank_id, t.parsed_date AS txn_date, txn_description,
    b.signed_value AS balance,
    coalesce(c.signed_value, -d.signed_value) AS account_gain
FROM bank_statement s
LEFT JOIN date_texts t ON t.raw_text = s.txn_date
LEFT JOIN money_texts b ON b.raw_text = s.balance
LEFT JOIN money_texts c ON c.raw_text = s.credit
LEFT JOIN money_texts d ON d.raw_text = s.debit
