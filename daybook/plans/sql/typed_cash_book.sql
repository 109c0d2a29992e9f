SELECT entry_id, description, counterparty, category, entry_type, amount,
    incurred, invoiced, processed, pay_method, bank_id, delta, paid,
    coalesce(incurred, invoiced, processed) AS arose,
    coalesce(processed, invoiced, incurred) AS handled
FROM dated_entries
