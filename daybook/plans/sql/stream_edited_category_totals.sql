SELECT date_trunc('month', coalesce(incurred, invoiced, processed))::DATE AS month_start, category,
    count(*) AS entries, sum(greatest(delta, 0)) AS income, sum(greatest(-delta, 0)) AS expenditure
FROM edited_entries
WHERE NOT internal
GROUP BY month_start, category
