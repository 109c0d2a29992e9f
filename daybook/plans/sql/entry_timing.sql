WITH labelled AS (
    SELECT *,
        [CASE WHEN day < DATE '2015-07-01' THEN 'before' WHEN day < DATE '2016-07-01' THEN 'during'
              WHEN day IS NOT NULL THEN 'after' END
         FOR day IN [accounting_date, payment_date, processed_date]] AS labels
    FROM annual_ledger
    WHERE least(accounting_date, processed_date, payment_date) < DATE '2016-07-01'
        AND greatest(accounting_date, processed_date, payment_date) >= DATE '2015-07-01'
)
SELECT * EXCLUDE (labels), labels[1] AS accounted,
    if(paid, labels[2], 'after') AS transferred, if(paid, labels[3], 'after') AS processed
FROM labelled
