WITH last_line AS (
    SELECT * FROM entry_bank_lines WHERE txn_date < DATE '2015-07-01'
    ORDER BY txn_date DESC, entry_id DESC, bank_order DESC LIMIT 1
)
SELECT DATE '2015-07-01' AS as_of, max(txn_date) AS txn_date, max(bank_order) AS bank_order,
    max(balance) AS balance
FROM last_line
