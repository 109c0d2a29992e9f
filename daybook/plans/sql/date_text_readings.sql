WITH cells AS (
    SELECT 'cash_book.incurred' AS source_column, incurred AS raw_text FROM cash_book
    UNION ALL SELECT 'cash_book.invoiced', invoiced FROM cash_book
    UNION ALL SELECT 'cash_book.processed', processed FROM cash_book
    UNION ALL SELECT 'bank_statement.txn_date', txn_date FROM bank_statement
    UNION ALL SELECT 'members.as_of', as_of FROM members
)
SELECT source_column, raw_text, count(*) AS cells, parsed_date
FROM cells JOIN date_texts USING (raw_text)
GROUP BY ALL
