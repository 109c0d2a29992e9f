WITH entries AS (
    SELECT counterparty, delta, date_trunc('month', accounting_date)::DATE AS month,
        12 * year(accounting_date) + month(accounting_date) AS month_number
    FROM annual_ledger WHERE counterparty IS NOT NULL AND accounting_date IS NOT NULL AND delta <> 0
), runs AS (
    SELECT *,
        month_number - dense_rank() OVER (PARTITION BY counterparty, delta ORDER BY month) AS run
    FROM entries
)
SELECT counterparty, delta, min(month) AS first_month, max(month) AS last_month,
    count(DISTINCT month)::INT AS months, count(*) AS entries
FROM runs
GROUP BY counterparty, delta, run HAVING months >= 4
