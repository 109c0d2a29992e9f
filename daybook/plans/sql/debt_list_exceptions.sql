WITH reasons AS (
    SELECT member_id, 'unreadable_payment' AS reason FROM member_balances WHERE unreadable > 0
    UNION SELECT member_id, 'no_record'
        FROM (SELECT member_id FROM previous_bills EXCEPT SELECT member_id FROM members)
    UNION SELECT member_id, 'undated_snapshot' FROM typed_members WHERE as_of IS NULL
    UNION SELECT member_id, 'tied_snapshots' FROM latest_member_records
        GROUP BY member_id HAVING count(*) > 1
    UNION SELECT member_id, 'not_affiliated' FROM latest_member_records WHERE affiliated <> 'Yes'
)
SELECT b.member_id, reason, known_debt
FROM member_balances b JOIN reasons r ON r.member_id IS NOT DISTINCT FROM b.member_id
WHERE known_debt > 0
