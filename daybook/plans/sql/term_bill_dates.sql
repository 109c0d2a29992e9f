SELECT DISTINCT bill_date FROM term_bill_lines
