SELECT b.member_id, member_no,
    -- A half penny above an even number of pennies goes down.
    round(known_debt - if(known_debt % 0.02 = 0.005, 0.005, 0), 2) AS owes,
    surname, other_names
FROM member_balances b
LEFT JOIN latest_member_records m ON m.member_id IS NOT DISTINCT FROM b.member_id
WHERE unreadable = 0 AND known_debt > 0 AND coalesce(affiliated, 'Yes') = 'Yes'
