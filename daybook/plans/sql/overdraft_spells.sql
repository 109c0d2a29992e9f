WITH lines AS (
    SELECT *, coalesce(lag(balance) OVER statement >= 0, true) AS after_credit,
        lead(txn_date) OVER statement AS next_date
    FROM typed_bank_statement WHERE balance IS NOT NULL
    WINDOW statement AS (ORDER BY bank_order)
), overdrawn AS (
    SELECT *, sum(after_credit::INT) OVER (ORDER BY bank_order) AS spell
    FROM lines WHERE balance < 0
)
SELECT min(bank_order) AS first_order, max(bank_order) AS last_order, count(*) AS line_count,
    min(balance) AS lowest_balance, first(txn_date ORDER BY bank_order) AS started,
    last(next_date ORDER BY bank_order) AS ended
FROM overdrawn
GROUP BY spell
