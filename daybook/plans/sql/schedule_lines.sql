-- The lines of all twelve schedules.
WITH timed AS (
    SELECT *,
        CASE WHEN accounted = 'before' AND processed = 'during' THEN 'start'
             WHEN accounted = 'during' AND processed = 'after' THEN 'end' END AS unpaid_at,
        CASE WHEN accounted = 'during' AND processed = 'before' THEN 'start'
             WHEN accounted = 'after' AND processed = 'during' THEN 'end' END AS prepaid_at,
        CASE WHEN processed = 'before' AND transferred <> 'before' THEN 'processed_unpaid'
             WHEN transferred = 'before' AND processed <> 'before' THEN 'unprocessed_paid'
             END AS transit
    FROM boundary_crossing_entries
), listed AS (
    SELECT 'unpaid_' || unpaid_at AS schedule, amount AS shown, * FROM timed
    UNION ALL SELECT 'debtors_' || unpaid_at, amount, * FROM timed WHERE amount > 0
    UNION ALL SELECT 'creditors_' || unpaid_at, -amount, * FROM timed WHERE amount < 0
    UNION ALL SELECT 'prepaid_' || prepaid_at, amount, * FROM timed
    UNION ALL SELECT transit || '_income_start', amount, * FROM timed WHERE amount > 0
    UNION ALL SELECT transit || '_expenditure_start', -amount, * FROM timed WHERE amount < 0
), relabelled AS (
    SELECT schedule, entry_id, accounting_date, processed_date, payment_date, shown AS amount,
        bank_id, description, counterparty, category, pay_method, accounted,
        if(paid, transferred, 'pending') AS transferred, processed
    FROM listed WHERE schedule IS NOT NULL
)
SELECT schedule,
    row_number() OVER (
        PARTITION BY schedule
        ORDER BY accounted, transferred, sign(amount), category, pay_method,
            accounting_date, payment_date, entry_id) AS line_no,
    * EXCLUDE (schedule)
FROM relabelled
