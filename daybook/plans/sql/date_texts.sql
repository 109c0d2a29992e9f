-- Every date text that occurs, with the date it stands for.
WITH texts AS (
    SELECT unnest([incurred, invoiced, processed]) AS raw_text FROM cash_book
    UNION SELECT unnest([incurred, invoiced, processed]) FROM cash_book_edits
    UNION SELECT txn_date FROM bank_statement
    UNION SELECT as_of FROM members
), parts AS (
    SELECT raw_text,
        regexp_extract(
            regexp_replace(trim(raw_text, ' '), '^([0-9]{2})([0-9]{2})([0-9]{4})$', '\1/\2/\3'),
            '^([0-9]{1,2})[-/. ]([0-9]{1,2}|[A-Za-z]+)[-/. ]([0-9]{4}|[0-9]{2})$',
            ['d', 'm', 'y']) AS part
    FROM texts
), numbers AS (
    SELECT raw_text,
        try_cast(part.d AS INT) AS d,
        coalesce(try_cast(part.m AS INT), month(try_strptime(part.m, ['%B', '%b']))) AS m,
        try_cast(part.y AS INT)
            + CASE WHEN length(part.y) = 4 THEN 0 WHEN part.y < '69' THEN 2000 ELSE 1900 END AS y
    FROM parts
)
SELECT raw_text, CASE WHEN y > 0 THEN try(make_date(y, m, d)) END AS parsed_date
FROM numbers
