WITH states AS (
    SELECT *, false AS removed FROM cash_book UNION ALL BY NAME SELECT DISTINCT * FROM cash_book_edits
), cells AS (
    SELECT edit_id, entry_id, edited_at, removed,
        unnest(['description', 'counterparty', 'category', 'entry_type', 'amount', 'incurred',
            'invoiced', 'processed', 'pay_method', 'bank_id']) AS column_name,
        unnest([description, counterparty, category, entry_type, amount, incurred,
            invoiced, processed, pay_method, bank_id::VARCHAR]) AS cell
    FROM states
)
SELECT edit_id, entry_id, edited_at,
    CASE WHEN removed THEN 'removed' WHEN lag(removed, 1, true) OVER history THEN 'added'
         ELSE 'changed' END AS action,
    column_name, lag(if(removed, NULL, cell)) OVER history AS old_value,
    if(removed, NULL, cell) AS new_value
FROM cells
WINDOW history AS (PARTITION BY entry_id, column_name ORDER BY edited_at NULLS FIRST, edit_id)
QUALIFY edit_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
