WITH books AS (
    SELECT bank_id, nullif(sum(delta), 0) AS account_transaction FROM typed_entries GROUP BY bank_id
), bank AS (
    SELECT bank_id, nullif(sum(account_gain), 0) AS bank_transaction
    FROM typed_bank_statement GROUP BY bank_id
)
SELECT * FROM books FULL JOIN bank USING (bank_id) WHERE bank_id IS NOT NULL
