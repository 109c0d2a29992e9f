SELECT side, category, sum(abs(delta)) AS total
FROM dated_entries
WHERE fiscal_year = 2015 AND NOT internal AND side IS NOT NULL
GROUP BY side, category
