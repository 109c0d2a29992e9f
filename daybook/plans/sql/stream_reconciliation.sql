SELECT * FROM bank_reconciliation
