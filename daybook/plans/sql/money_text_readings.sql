WITH cells AS (
    SELECT 'cash_book.amount' AS source_column, amount AS raw_text FROM cash_book
    UNION ALL SELECT 'bank_statement.debit', debit FROM bank_statement
    UNION ALL SELECT 'bank_statement.credit', credit FROM bank_statement
    UNION ALL SELECT 'bank_statement.balance', balance FROM bank_statement
    UNION ALL SELECT 'previous_bills.payment', payment FROM previous_bills
)
SELECT source_column, raw_text, count(*) AS cells, signed_value, digits_value
FROM cells JOIN money_texts USING (raw_text)
GROUP BY ALL
