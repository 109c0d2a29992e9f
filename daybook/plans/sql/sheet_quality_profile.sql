WITH cells AS (
    SELECT 'cash_book' AS table_name, column_name, cell FROM cash_book
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (entry_id, bank_id))))
    UNION ALL SELECT 'bank_statement', column_name, cell FROM bank_statement
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (bank_order, bank_id))))
    UNION ALL SELECT 'previous_bills', column_name, cell FROM previous_bills
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'members', column_name, cell FROM members
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(cells.table_name) AS row_count,
    row_count - count(cell) AS null_count,
    count(*) FILTER (cell LIKE ' %' OR cell LIKE '% ') AS padded_count,
    count(DISTINCT cell) AS distinct_count,
    max(length(cell))::INT AS max_length,
    CASE WHEN column_name IN ('amount', 'debit', 'credit', 'balance', 'payment')
            THEN count(cell) - count(signed_value)
         WHEN column_name IN ('incurred', 'invoiced', 'processed', 'txn_date', 'as_of')
            THEN count(cell) - count(parsed_date) END AS unreadable_count
FROM information_schema.columns
LEFT JOIN cells USING (table_name, column_name)
LEFT JOIN money_texts m ON m.raw_text = cell
LEFT JOIN date_texts d ON d.raw_text = cell
WHERE data_type = 'VARCHAR'
    AND table_name IN ('cash_book', 'bank_statement', 'previous_bills', 'members')
GROUP BY table_name, column_name
