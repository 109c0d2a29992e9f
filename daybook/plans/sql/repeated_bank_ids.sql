WITH both_sheets AS (
    SELECT 'cash_book' AS sheet, entry_id AS row_id, bank_id, description FROM cash_book
    UNION ALL SELECT 'bank_statement', bank_order, bank_id, txn_description FROM bank_statement
)
SELECT sheet, row_id, bank_id, count(*) OVER (PARTITION BY sheet, bank_id) AS rows_with_id,
    description
FROM both_sheets
WHERE bank_id IS NOT NULL
QUALIFY rows_with_id > 1
