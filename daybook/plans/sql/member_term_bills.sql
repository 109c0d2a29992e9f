WITH owed AS (
    SELECT DISTINCT member_id, owes FROM member_debts_run
), tickets AS (
    SELECT user_id AS member_id, sum(price_paid) AS charged,
        count(*) - count(price_paid) AS priceless,
        sum(price_paid) FILTER (deductible AND event_id NOT IN (346, 347)) AS deducted
    FROM term_tickets WHERE event_status = 1 GROUP BY user_id
)
SELECT member_id, coalesce(owes, 0) AS arrears, coalesce(charged, 0) AS charges,
    coalesce(deducted, 0) AS deductions, coalesce(priceless, 0) AS unpriced,
    arrears + charges - deductions AS due
FROM owed FULL JOIN tickets USING (member_id)
WHERE member_id IS NOT NULL
