WITH versions AS (
    SELECT false AS edited, * FROM dated_entries
    UNION ALL BY NAME SELECT true AS edited, * FROM edited_entries
)
SELECT fiscal_year, category,
    sum(if(NOT edited AND delta > 0, delta, 0)) AS income_before,
    sum(if(edited AND delta > 0, delta, 0)) AS income_after,
    sum(if(NOT edited AND delta < 0, -delta, 0)) AS expenditure_before,
    sum(if(edited AND delta < 0, -delta, 0)) AS expenditure_after,
    (income_after - expenditure_after) - (income_before - expenditure_before) AS net_change
FROM versions
WHERE fiscal_year IS NOT NULL AND NOT internal
GROUP BY fiscal_year, category
HAVING income_before <> income_after OR expenditure_before <> expenditure_after
