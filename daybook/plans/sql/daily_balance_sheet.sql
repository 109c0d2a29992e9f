WITH days AS (
    SELECT unnest(generate_series(DATE '2013-07-01', DATE '2017-07-01', INTERVAL 1 DAY))::DATE
        AS as_of
), states AS (
    SELECT as_of, delta, pay_method = 'cash' AND bank_id IS NULL AS cash,
        greatest(delta, 0) AS money_in, greatest(-delta, 0) AS money_out,
        coalesce(accounting_date < as_of, false) AS a,
        coalesce(paid AND processed_date < as_of, false) AS p,
        coalesce(payment_date < as_of, false) AS t
    FROM days
    LEFT JOIN annual_ledger ON least(accounting_date, processed_date, payment_date) < as_of
), books AS (
    SELECT as_of,
        sum(if(a AND NOT p, money_in, 0)) AS debtors,
        sum(if(a AND NOT p, money_out, 0)) AS creditors,
        sum(if(p AND NOT a, money_in, 0)) AS prepaid_income,
        sum(if(p AND NOT a, money_out, 0)) AS prepaid_expenditure,
        sum(if(p AND NOT t, money_in, 0)) AS processed_unpaid_income,
        sum(if(p AND NOT t, money_out, 0)) AS processed_unpaid_expenditure,
        sum(if(t AND NOT p, money_in, 0)) AS unprocessed_paid_income,
        sum(if(t AND NOT p, money_out, 0)) AS unprocessed_paid_expenditure,
        sum(if(t AND cash, money_in - money_out, 0)) AS cash_in_hand
    FROM states GROUP BY as_of
), closings AS (
    SELECT txn_date, arg_max(balance, bank_order) AS balance
    FROM typed_bank_statement WHERE balance IS NOT NULL AND txn_date IS NOT NULL GROUP BY txn_date
)
SELECT as_of, coalesce(balance, 0) AS bank_balance, books.* EXCLUDE (as_of),
    bank_balance + cash_in_hand + debtors + prepaid_expenditure + processed_unpaid_income
        + unprocessed_paid_expenditure - creditors - prepaid_income - processed_unpaid_expenditure
        - unprocessed_paid_income AS total_assets
FROM books ASOF LEFT JOIN closings ON as_of > txn_date
