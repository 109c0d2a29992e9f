WITH per_type AS (
    SELECT category, entry_type, if(count(amount) = count(*), sum(amount), 0) AS total
    FROM transfer_ledger
    WHERE incurred >= DATE '2014-07-01' AND incurred < DATE '2015-07-01'
    GROUP BY category, entry_type
)
SELECT category, sum(if(entry_type = 'income', total, 0)) AS income,
    sum(if(entry_type = 'expenditure', total, 0)) AS expenditure, income - expenditure AS net
FROM per_type
GROUP BY category
