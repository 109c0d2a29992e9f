-- Every money text that occurs, with its three readings.
WITH texts AS (
    SELECT amount AS raw_text FROM cash_book
    UNION SELECT amount FROM cash_book_edits
    UNION SELECT unnest([debit, credit, balance]) FROM bank_statement
    UNION SELECT payment FROM previous_bills
), numbers AS (
    SELECT raw_text,
        regexp_extract(trim(replace(replace(raw_text, '£', ''), ',', ''), ' '),
                       '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') AS with_sign,
        regexp_extract(regexp_replace(raw_text, '[^0-9.]', '', 'g'),
                       '^([0-9]+\.?[0-9]*|\.[0-9]+)$') AS without_sign
    FROM texts
)
SELECT raw_text,
    try_cast(with_sign AS DECIMAL(18, 2)) AS signed_value,
    try_cast(with_sign AS DECIMAL(20, 4)) AS fine_value,
    try_cast(without_sign AS DECIMAL(18, 2)) AS digits_value
FROM numbers
