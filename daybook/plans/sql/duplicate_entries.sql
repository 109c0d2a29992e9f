SELECT entry_id, lag(entry_id) OVER alike AS previous_entry_id, accounting_date, delta,
    (accounting_date - lag(accounting_date) OVER alike)::INT AS days_apart
FROM annual_ledger
WHERE counterparty IS NOT NULL AND accounting_date IS NOT NULL AND delta <> 0
WINDOW alike AS (
    PARTITION BY delta, lower(trim(counterparty, ' ')), lower(trim(description, ' '))
    ORDER BY accounting_date, entry_id)
QUALIFY days_apart <= 7
