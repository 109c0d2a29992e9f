SELECT user_id, total FROM stream_ticket_deductions
