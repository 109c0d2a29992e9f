SELECT txn_date, count(*) AS line_count, sum(greatest(account_gain, 0)) AS money_in,
    sum(greatest(-account_gain, 0)) AS money_out,
    last(balance ORDER BY bank_order) FILTER (balance IS NOT NULL) AS closing_balance
FROM typed_bank_statement
GROUP BY txn_date
