WITH levels AS (
    SELECT CASE grouping(fiscal_year, category)
            WHEN 0 THEN 'category' WHEN 1 THEN 'year' ELSE 'all' END AS level,
        fiscal_year, category, count(*) AS entries,
        coalesce(sum(greatest(delta, 0)), 0) AS income,
        coalesce(sum(greatest(-delta, 0)), 0) AS expenditure, income - expenditure AS net
    FROM dated_entries WHERE fiscal_year IS NOT NULL AND NOT internal
    GROUP BY ROLLUP (fiscal_year, category)
)
SELECT a.*, b.net AS prior_net
FROM levels a LEFT JOIN levels b
    ON b.level = a.level AND b.category IS NOT DISTINCT FROM a.category
        AND b.fiscal_year = a.fiscal_year - 1
