SELECT user_id, count(*) AS tickets,
    CASE WHEN count(price_paid) = count(*) THEN sum(price_paid) END AS total
FROM term_tickets
WHERE deductible AND event_id NOT IN (346, 347)
GROUP BY user_id
