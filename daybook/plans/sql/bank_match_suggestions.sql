SELECT bank_order, txn_date, account_gain, count(e.entry_id) AS candidates,
    first(e.entry_id ORDER BY processed_date DESC, e.entry_id) AS entry_id,
    min(txn_date - processed_date)::INT AS gap_days
FROM typed_bank_statement l
LEFT JOIN (SELECT * FROM annual_ledger WHERE NOT paid) e
    ON delta = account_gain AND processed_date BETWEEN txn_date - 7 AND txn_date
WHERE l.bank_id IS NULL AND txn_date IS NOT NULL AND account_gain <> 0
GROUP BY bank_order, txn_date, account_gain
