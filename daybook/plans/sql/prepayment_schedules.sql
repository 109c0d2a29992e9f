SELECT * FROM schedule_lines WHERE starts_with(schedule, 'prepaid_')
