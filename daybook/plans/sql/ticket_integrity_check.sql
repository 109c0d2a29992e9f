SELECT purchase_id, 'unknown_event' AS fault FROM purchases ANTI JOIN ticket_events USING (event_id)
UNION ALL SELECT purchase_id, 'undated_event'
    FROM priced_tickets SEMI JOIN ticket_events USING (event_id) WHERE event_time IS NULL
UNION ALL SELECT purchase_id, 'unknown_option'
    FROM purchases ANTI JOIN event_options USING (event_option_id) WHERE event_option_id IS NOT NULL
UNION ALL SELECT purchase_id, 'foreign_option'
    FROM purchases p JOIN event_options o USING (event_option_id)
    WHERE coalesce(p.event_id <> o.event_id, true)
UNION ALL SELECT purchase_id, 'no_price' FROM priced_tickets WHERE price_paid IS NULL
UNION ALL SELECT purchase_id, 'unknown_user' FROM purchases ANTI JOIN members ON member_id = user_id
