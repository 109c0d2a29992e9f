SELECT * FROM daily_balance_sheet WHERE as_of IN (DATE '2015-07-01', DATE '2016-07-01')
