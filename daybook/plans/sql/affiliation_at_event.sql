SELECT purchase_id, user_id, event_time::DATE AS event_date, valid_from, affiliated, member_no
FROM priced_tickets LEFT JOIN member_history
    ON member_id = user_id AND valid_from <= event_time::DATE
        AND coalesce(valid_to, DATE 'infinity') > event_time::DATE
