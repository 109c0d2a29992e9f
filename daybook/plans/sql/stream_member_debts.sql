SELECT * FROM member_debts_run
