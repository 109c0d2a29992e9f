WITH items AS (
    SELECT bill_date, NULL AS kind, NULL AS delta FROM term_bill_dates
    UNION ALL SELECT max(bill_date), 'bill', delta FROM term_bill_lines GROUP BY entry_id, delta
    UNION ALL SELECT bill_date, 'charge', delta
        FROM next_bill_assignment JOIN typed_entries USING (entry_id)
)
SELECT bill_date,
    count(*) FILTER (kind = 'bill') AS bill_entries,
    coalesce(sum(delta) FILTER (kind = 'bill'), 0) AS bill_total,
    count(*) FILTER (kind = 'charge') AS charged_entries,
    coalesce(sum(delta) FILTER (kind = 'charge'), 0) AS charged_total,
    bill_total - charged_total AS difference
FROM items
GROUP BY bill_date
