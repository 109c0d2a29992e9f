WITH months AS (
    SELECT unnest(range(DATE '2013-07-01', DATE '2017-07-01', INTERVAL 1 MONTH))::DATE AS start
)
SELECT start, sum(greatest(delta, 0)) AS income, sum(greatest(-delta, 0)) AS expenditure,
    income - expenditure AS net
FROM months LEFT JOIN dated_entries ON date_trunc('month', accounting_date) = start AND NOT internal
GROUP BY start
