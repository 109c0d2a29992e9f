SELECT e.event_id, e.event_name, e.event_status,
    count(purchase_id) AS tickets, count(DISTINCT user_id) AS buyers,
    count(purchase_id) - count(price_paid) AS unpriced,
    coalesce(sum(price_paid), 0) AS takings,
    coalesce(sum(price_paid) FILTER (deductible), 0) AS deductible_takings
FROM ticket_events e
LEFT JOIN priced_tickets t ON t.event_id = e.event_id AND ticket_status IN (0, 2)
GROUP BY ALL
