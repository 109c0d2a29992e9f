WITH RECURSIVE numbers AS (
    SELECT DISTINCT member_id, member_no FROM members WHERE member_id IS NOT NULL
), reach (member_id, other) AS (
    SELECT member_id, member_id FROM numbers
    UNION SELECT r.member_id, y.member_id
        FROM reach r JOIN numbers x ON x.member_id = other JOIN numbers y USING (member_no)
)
SELECT r.member_id, min(other) AS person_id, count(*) AS id_count,
    coalesce(sum(known_debt), 0) AS person_owes
FROM reach r LEFT JOIN member_balances b ON b.member_id = other
GROUP BY r.member_id
