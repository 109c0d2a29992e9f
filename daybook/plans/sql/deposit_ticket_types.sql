SELECT deposit_id,
    coalesce(nullif(regexp_extract(description, 'ticket type: (\P{Cc}+?)<br>', 1), ''), 'NA')
        AS ticket_type,
    ticket_type = 'manual' AS manual
FROM deposits
