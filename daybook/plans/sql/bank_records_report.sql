SELECT row_number() OVER (ORDER BY bank_order) AS line_no, * EXCLUDE (bank_order)
FROM typed_bank_statement
WHERE txn_date >= DATE '2015-07-01'
