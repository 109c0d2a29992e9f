SELECT bank_id, CASE WHEN count(txn_date) = count(*) THEN max(txn_date) END AS bank_date
FROM typed_bank_statement
WHERE bank_id IS NOT NULL
GROUP BY bank_id
