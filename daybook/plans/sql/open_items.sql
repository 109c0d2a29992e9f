-- The debtors and creditors at both ends of the year.
SELECT *
FROM (SELECT unnest([DATE '2015-07-01', DATE '2016-07-01']) AS as_of, * FROM annual_ledger)
WHERE delta <> 0 AND accounting_date < as_of
    AND NOT coalesce(paid AND processed_date < as_of, false)
