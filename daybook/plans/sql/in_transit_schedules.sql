SELECT * FROM schedule_lines WHERE contains(schedule, 'processed_')
