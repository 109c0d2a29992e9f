-- The term bills, once for each statement line.
SELECT entry_id, delta, provisional_date AS bill_date
FROM entry_bank_lines JOIN typed_entries USING (entry_id)
WHERE regexp_matches(description, '^College Charges for .+ Term$') AND provisional_date IS NOT NULL
