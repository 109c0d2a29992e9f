WITH sheet_rows AS (
    SELECT 'cash_book' AS sheet, entry_id AS row_id, bank_id, delta AS amount, NOT paid AS is_open,
        [accounting_date, processed_date, payment_date] AS dates
    FROM annual_ledger
    UNION ALL
    SELECT 'bank_statement', bank_order, bank_id, account_gain, bank_id IS NULL, [txn_date]
    FROM typed_bank_statement
), reasons AS (
    SELECT *, CASE
        WHEN is_open THEN 'open'
        WHEN list_count(dates) < len(dates) THEN 'undated'
        WHEN list_max(dates) >= DATE '2016-07-01' THEN 'current'
        WHEN bank_id IN (SELECT bank_id FROM bank_reconciliation) THEN 'unreconciled'
    END AS reason
    FROM sheet_rows
)
SELECT sheet, row_id, bank_id, amount::DECIMAL(18, 2) AS amount, coalesce(reason, CASE
    WHEN bank_id IN (SELECT bank_id FROM reasons WHERE reason IS NOT NULL) THEN 'linked'
    ELSE 'archived'
END) AS status
FROM reasons
