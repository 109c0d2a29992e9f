WITH reports (report, row_count, total) AS (
    SELECT 'ledger_excess_check', count(*), sum(error) FROM ledger_excess_check
    UNION ALL SELECT 'bank_id_set_check', count(*), 0 FROM bank_id_set_check
    UNION ALL SELECT 'repeated_bank_ids', count(*), 0 FROM repeated_bank_ids
    UNION ALL SELECT 'transfer_ledger', count(*), sum(amount) FROM transfer_ledger
    UNION ALL SELECT 'category_net', count(*), sum(net) FROM category_net
    UNION ALL SELECT 'matched_bank_balance', count(*), sum(balance) FROM matched_bank_balance
    UNION ALL SELECT 'receivables', count(*), sum(amount)
        FROM receivables_and_liabilities WHERE side = 'receivables'
    UNION ALL SELECT 'liabilities', count(*), sum(amount)
        FROM receivables_and_liabilities WHERE side = 'liabilities'
)
SELECT report, row_count, coalesce(total, 0) AS control_total FROM reports
