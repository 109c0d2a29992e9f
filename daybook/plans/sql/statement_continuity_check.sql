SELECT bank_order, lag(bank_order) OVER lines AS previous_order, txn_date, balance,
    (lag(balance) OVER lines)::DECIMAL(28, 2) + account_gain AS expected_balance,
    balance - expected_balance AS difference
FROM typed_bank_statement
WINDOW lines AS (ORDER BY bank_order)
QUALIFY difference <> 0
