SELECT * EXCLUDE (edit_id) FROM typed_rows WHERE edit_id IS NULL
