SELECT * EXCLUDE (edit_id) FROM dated_rows WHERE edit_id IS NULL
