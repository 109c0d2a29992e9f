-- The rows of the cash book and of its edits, with their cells read.
WITH entries AS (
    SELECT *, NULL::BIGINT AS edit_id FROM cash_book
    UNION ALL BY NAME SELECT DISTINCT * EXCLUDE (edited_at, removed) FROM cash_book_edits
)
SELECT edit_id, entry_id, bank_id, description, counterparty, category, entry_type, pay_method,
    m.signed_value AS amount,
    m.digits_value AS unsigned_amount,
    CASE WHEN entry_type IS NULL OR m.signed_value IS NULL THEN NULL
         WHEN entry_type = 'income' THEN m.signed_value
         WHEN entry_type = 'expenditure' THEN -m.signed_value ELSE 0 END AS delta,
    a.parsed_date AS incurred, b.parsed_date AS invoiced, c.parsed_date AS processed
FROM entries e
LEFT JOIN money_texts m ON m.raw_text = e.amount
LEFT JOIN date_texts a ON a.raw_text = e.incurred
LEFT JOIN date_texts b ON b.raw_text = e.invoiced
LEFT JOIN date_texts c ON c.raw_text = e.processed
