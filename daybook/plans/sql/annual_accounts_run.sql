WITH schedules AS (
    SELECT unnest([
        'unpaid_start', 'debtors_start', 'creditors_start', 'unpaid_end', 'debtors_end',
        'creditors_end', 'prepaid_start', 'prepaid_end',
        'processed_unpaid_income_start', 'processed_unpaid_expenditure_start',
        'unprocessed_paid_income_start', 'unprocessed_paid_expenditure_start']) AS schedule
), reports (report, row_count, total) AS (
    SELECT 'all_transactions', count(*), sum(amount) FROM all_transactions_report
    UNION ALL SELECT 'bank_records', count(*), sum(account_gain) FROM bank_records_report
    UNION ALL SELECT 'transactions_by_category', count(*), sum(amount) FROM transactions_by_category
    UNION ALL SELECT 'income_overview', count(*), sum(total)
        FROM income_expenditure_overviews WHERE side = 'income'
    UNION ALL SELECT 'expenditure_overview', count(*), sum(total)
        FROM income_expenditure_overviews WHERE side = 'expenditure'
    UNION ALL SELECT 'balance_sheet_' || if(year(as_of) = 2015, 'start', 'end'), 1, total_assets
        FROM year_end_balance_sheets
    UNION ALL SELECT 'monthly_balance_sheet', count(*), sum(net) FROM monthly_balance_sheet
    UNION ALL SELECT schedule, count(entry_id), sum(amount)
        FROM schedules LEFT JOIN schedule_lines USING (schedule) GROUP BY schedule
)
SELECT report, row_count, coalesce(total, 0) AS control_total FROM reports
