SELECT entry_id, processed,
    CASE WHEN processed = (SELECT max(bill_date) FROM term_bill_dates) THEN processed
         ELSE (SELECT min(b.bill_date) FROM term_bill_dates b WHERE b.bill_date > processed)
    END AS bill_date
FROM typed_entries
WHERE pay_method = 'bill'
