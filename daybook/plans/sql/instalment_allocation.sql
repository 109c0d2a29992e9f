WITH entries AS (
    SELECT bank_id, sign(delta) AS direction, entry_id,
        sum(abs(delta)) OVER (PARTITION BY bank_id, sign(delta) ORDER BY accounting_date, entry_id)
            AS entry_end,
        entry_end - abs(delta) AS entry_start
    FROM annual_ledger WHERE delta <> 0
), lines AS (
    SELECT bank_id, sign(account_gain) AS direction, bank_order, txn_date,
        sum(abs(account_gain)) OVER (PARTITION BY bank_id, sign(account_gain) ORDER BY bank_order)
            AS line_end,
        line_end - abs(account_gain) AS line_start
    FROM typed_bank_statement WHERE account_gain <> 0
)
SELECT bank_id, entry_id, bank_order, txn_date,
    direction * (least(entry_end, line_end) - greatest(entry_start, line_start)) AS allocated
FROM entries JOIN lines USING (bank_id, direction)
WHERE entry_start < line_end AND line_start < entry_end
