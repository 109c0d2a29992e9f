SELECT if(entry_type = 'income', 'receivables', 'liabilities') AS side,
    entry_id, bank_order, description, incurred, transferred, amount
FROM transfer_ledger
WHERE entry_type IN ('income', 'expenditure') AND incurred < DATE '2015-07-01'
    AND coalesce(transferred >= DATE '2015-07-01', true)
