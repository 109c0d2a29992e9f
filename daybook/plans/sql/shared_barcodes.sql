WITH uses AS (
    SELECT lower(quoted) AS code, user_id, count(*) AS n FROM quoted_barcodes
    WHERE quoted <> '' AND user_id IS NOT NULL GROUP BY ALL
)
SELECT code, count(*) AS buyers, sum(n)::BIGINT AS tickets,
    first(user_id ORDER BY n DESC, user_id) AS main_user_id
FROM uses
GROUP BY code HAVING count(*) > 1
