-- The billable tickets for events in the billing period.
SELECT * FROM priced_tickets
WHERE ticket_status IN (0, 2) AND event_time >= DATE '2016-12-06' AND event_time < DATE '2017-03-25'
