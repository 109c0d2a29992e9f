WITH per_id AS (
    SELECT bank_id,
        CASE WHEN count(ledger_delta) = count(*) THEN sum(ledger_delta) END AS ledger_delta,
        first(bank_delta ORDER BY bank_order) AS bank_delta
    FROM entry_bank_lines WHERE bank_id IS NOT NULL GROUP BY bank_id
)
SELECT *, ledger_delta - bank_delta AS error FROM per_id WHERE ledger_delta > bank_delta
