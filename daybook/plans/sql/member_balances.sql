SELECT member_id, -sum(fine_value) AS known_debt, count(*) - count(fine_value) AS unreadable
FROM previous_bills LEFT JOIN money_texts ON raw_text = payment
GROUP BY member_id
