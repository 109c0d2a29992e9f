WITH sized AS (
    SELECT entry_id, side, category, abs(delta) AS amount FROM dated_entries WHERE side IS NOT NULL
), quartiles AS (
    SELECT side, category, list_sort(list(amount))[(count(*) + 3) // 4] AS q1,
        list_sort(list(amount))[(3 * count(*) + 3) // 4] AS q3
    FROM sized GROUP BY side, category
)
SELECT s.*, q1, q3
FROM sized s JOIN quartiles q ON q.side = s.side AND q.category IS NOT DISTINCT FROM s.category
WHERE amount > q3 + 3 * (q3 - q1)::DECIMAL(28, 2)
