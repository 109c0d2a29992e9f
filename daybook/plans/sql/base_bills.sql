SELECT user_id, deductible, CASE WHEN count(price_paid) = count(*) THEN sum(price_paid) END AS total
FROM term_tickets
WHERE event_status = 1
GROUP BY user_id, deductible
