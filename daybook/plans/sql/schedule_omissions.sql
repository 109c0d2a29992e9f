SELECT as_of, entry_id, counterparty, accounting_date, processed_date, paid, delta
FROM open_items o
WHERE NOT EXISTS (
    SELECT 1 FROM schedule_lines s
    WHERE s.entry_id = o.entry_id
        AND schedule = if(as_of = DATE '2015-07-01', 'unpaid_start', 'unpaid_end'))
