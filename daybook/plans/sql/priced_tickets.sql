SELECT purchase_id, user_id, p.event_id, p.event_option_id, ticket_status, message,
    event_status, ticketed, event_name,
    CASE WHEN regexp_full_match(e.event_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            AND e.event_time >= '0001'
         THEN try_strptime(e.event_time, '%Y-%m-%d %H:%M:%S') END AS event_time,
    coalesce(option_price, price) AS price_paid,
    quoted <> '' AS barcode,
    regexp_matches(event_name,
        '[Ff]ormal Hall|Society (Annual )?[dD]inner|^(Society )?Annual Dinner$|^Society.*[dD]inner$|Society Burns Night Supper'
    ) AS dinner,
    coalesce(event_status IN (0, 1) AND ticket_status IN (0, 2), false)
        AND barcode AND dinner AS deductible
FROM quoted_barcodes p
LEFT JOIN event_options o ON o.event_id = p.event_id AND o.event_option_id = p.event_option_id
LEFT JOIN ticket_events e ON e.event_id = p.event_id
