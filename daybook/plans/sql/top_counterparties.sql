WITH totals AS (
    SELECT fiscal_year, side, counterparty, count(*) AS entries, sum(abs(delta)) AS total
    FROM dated_entries
    WHERE fiscal_year IS NOT NULL AND side IS NOT NULL AND counterparty IS NOT NULL AND NOT internal
    GROUP BY ALL
)
SELECT fiscal_year, side,
    (row_number() OVER (PARTITION BY fiscal_year, side ORDER BY total DESC, counterparty))::INT
        AS position,
    counterparty, entries, total, total / sum(total) OVER (PARTITION BY fiscal_year, side) AS share
FROM totals
QUALIFY position <= 10
