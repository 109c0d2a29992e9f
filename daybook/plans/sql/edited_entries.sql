-- The entries that remain after all edits, with their dates.
SELECT * FROM dated_rows ANTI JOIN cash_book_edits USING (entry_id)
UNION ALL
SELECT * FROM dated_rows WHERE edit_id IN (SELECT edit_id FROM deciding_edits WHERE NOT removed)
