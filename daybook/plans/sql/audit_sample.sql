WITH laid_out AS (
    SELECT entry_id, accounting_date, delta,
        sum(abs(delta)) OVER (ORDER BY accounting_date, entry_id) AS cumulative
    FROM dated_entries WHERE fiscal_year = 2015 AND delta <> 0
)
SELECT *,
    ((100 * cumulative + 50000)::HUGEINT // 100000
        - (100 * (cumulative - abs(delta)) + 50000)::HUGEINT // 100000)::BIGINT AS hits
FROM laid_out
WHERE hits > 0
