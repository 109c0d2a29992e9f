WITH items AS (
    SELECT if(delta > 0, 'debtors', 'creditors') AS side, counterparty, abs(delta) AS amount,
        as_of - accounting_date AS age
    FROM open_items WHERE as_of = DATE '2016-07-01'
)
SELECT side, counterparty, count(*) AS entries,
    sum(if(age BETWEEN 1 AND 30, amount, 0)) AS days_1_30,
    sum(if(age BETWEEN 31 AND 60, amount, 0)) AS days_31_60,
    sum(if(age BETWEEN 61 AND 90, amount, 0)) AS days_61_90,
    sum(if(age > 90, amount, 0)) AS days_over_90,
    sum(amount) AS total
FROM items
GROUP BY side, counterparty
