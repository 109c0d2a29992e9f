-- The rows of the cash book and of its edits, with their three dates.
SELECT *,
    bank_id IS NOT NULL OR coalesce(pay_method IN ('cash', 'other', 'bill'), false) AS paid,
    coalesce(incurred, invoiced, processed, bank_date) AS accounting_date,
    CASE WHEN paid THEN coalesce(bank_date, processed, invoiced, incurred) END AS payment_date,
    coalesce(processed, payment_date) AS processed_date,
    (year(accounting_date) - (month(accounting_date) < 7)::INT)::INT AS fiscal_year,
    CASE WHEN delta > 0 THEN 'income' WHEN delta < 0 THEN 'expenditure' END AS side,
    coalesce(category IN ('Accounting', 'Cash Accounting'), false) AS internal
FROM typed_rows LEFT JOIN last_bank_dates USING (bank_id)
