WITH lags AS (
    SELECT fiscal_year, pay_method, count(*) AS entries,
        list_sort(list((payment_date - accounting_date)::INT)) AS days
    FROM dated_entries WHERE accounting_date IS NOT NULL AND payment_date IS NOT NULL
    GROUP BY ALL
)
SELECT fiscal_year, pay_method, entries, list_avg(days) AS mean_days,
    days[(50 * entries + 99) // 100] AS p50_days,
    days[(90 * entries + 99) // 100] AS p90_days,
    days[(99 * entries + 99) // 100] AS p99_days
FROM lags
