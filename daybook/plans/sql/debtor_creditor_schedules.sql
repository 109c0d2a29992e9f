SELECT * FROM schedule_lines WHERE regexp_matches(schedule, '^(unpaid|debtors|creditors)_')
