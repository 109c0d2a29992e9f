WITH entries AS (
    SELECT fiscal_year, category, month(accounting_date) AS m, coalesce(delta, 0) AS net
    FROM dated_entries WHERE fiscal_year IS NOT NULL AND NOT internal
)
SELECT fiscal_year, category,
    sum(if(m = 7, net, 0)) AS net_jul, sum(if(m = 8, net, 0)) AS net_aug,
    sum(if(m = 9, net, 0)) AS net_sep, sum(if(m = 10, net, 0)) AS net_oct,
    sum(if(m = 11, net, 0)) AS net_nov, sum(if(m = 12, net, 0)) AS net_dec,
    sum(if(m = 1, net, 0)) AS net_jan, sum(if(m = 2, net, 0)) AS net_feb,
    sum(if(m = 3, net, 0)) AS net_mar, sum(if(m = 4, net, 0)) AS net_apr,
    sum(if(m = 5, net, 0)) AS net_may, sum(if(m = 6, net, 0)) AS net_jun,
    sum(net) AS net_year
FROM entries
GROUP BY fiscal_year, category
