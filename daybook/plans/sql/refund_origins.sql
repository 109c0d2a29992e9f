SELECT r.entry_id, r.amount, o.entry_id AS origin_entry_id,
    (r.accounting_date - o.accounting_date)::INT AS days_after
FROM dated_entries r LEFT JOIN dated_entries o
    ON o.amount = -r.amount AND o.counterparty = r.counterparty AND o.entry_type = r.entry_type
        AND o.accounting_date BETWEEN r.accounting_date - 90 AND r.accounting_date
WHERE r.amount < 0
QUALIFY row_number() OVER (
    PARTITION BY r.entry_id ORDER BY o.accounting_date DESC, o.entry_id DESC) = 1
