WITH movements AS (
    SELECT category, delta, accounting_date AS day, 'open_items' AS debited, 'result' AS credited
    FROM annual_ledger
    UNION ALL
    SELECT category, delta, processed_date, 'in_transit', 'open_items' FROM annual_ledger WHERE paid
    UNION ALL
    SELECT category, delta, payment_date, if(bank_id IS NULL, pay_method, 'bank'), 'in_transit'
    FROM annual_ledger
), posted AS (
    SELECT (year(day) - (month(day) < 7)::INT)::INT AS fiscal_year, category AS entry_category,
        unnest([debited, credited]) AS account, unnest([delta, -delta]) AS amount
    FROM movements WHERE day IS NOT NULL AND delta <> 0
), yearly AS (
    SELECT fiscal_year, account, if(account = 'result', entry_category, NULL) AS category,
        count(*) AS postings, sum(greatest(amount, 0)) AS debits,
        sum(greatest(-amount, 0)) AS credits
    FROM posted GROUP BY ALL
), opened AS (
    SELECT *, (
        SELECT coalesce(sum(e.debits - e.credits), 0) FROM yearly e
        WHERE e.fiscal_year < y.fiscal_year AND e.account = y.account
            AND e.category IS NOT DISTINCT FROM y.category
    ) AS opening FROM yearly y
)
SELECT fiscal_year, account, category, postings, opening, debits, credits,
    opening + debits - credits AS closing
FROM opened
