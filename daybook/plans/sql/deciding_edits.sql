-- The latest edit of each entry.
SELECT * FROM cash_book_edits
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY edited_at DESC, edit_id DESC) = 1
