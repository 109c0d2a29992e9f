SELECT bank_id, 'cash_book' AS only_in
FROM (SELECT bank_id FROM cash_book EXCEPT SELECT bank_id FROM bank_statement)
UNION ALL
SELECT bank_id, 'bank_statement'
FROM (SELECT bank_id FROM bank_statement EXCEPT SELECT bank_id FROM cash_book)
