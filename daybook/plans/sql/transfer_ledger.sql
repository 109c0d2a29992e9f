SELECT entry_id, bank_order, description, category, entry_type, pay_method,
    unsigned_amount AS amount, coalesce(incurred, e.processed) AS incurred,
    CASE WHEN pay_method = 'bill' THEN bill_date
         WHEN pay_method <> 'bill' THEN e.processed END AS transferred
FROM typed_entries e
JOIN entry_bank_lines USING (entry_id)
LEFT JOIN next_bill_assignment USING (entry_id)
