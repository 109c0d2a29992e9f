WITH RECURSIVE names AS (
    SELECT counterparty, count(*) AS entries,
        lower(trim(regexp_replace(counterparty, ' +', ' ', 'g'), ' ')) AS plain
    FROM cash_book WHERE counterparty IS NOT NULL GROUP BY counterparty
), edits AS (
    SELECT plain, place, plain[:place - 1] || plain[place + 1:] AS rest
    FROM (SELECT DISTINCT plain, unnest(generate_series(1, length(plain))) AS place FROM names)
), links (a, b) AS (
    SELECT x.plain, y.plain FROM edits x JOIN edits y USING (place, rest)
    UNION SELECT x.plain, y.plain FROM edits x JOIN names y ON y.plain = x.rest
    UNION SELECT y.plain, x.plain FROM edits x JOIN names y ON y.plain = x.rest
), reach (plain, other) AS (
    SELECT plain, plain FROM names
    UNION SELECT plain, b FROM reach JOIN links ON a = other
)
SELECT n.counterparty, n.entries,
    first(o.counterparty ORDER BY o.entries DESC, o.counterparty) AS group_name,
    count(*) AS spellings
FROM names n JOIN reach USING (plain) JOIN names o ON o.plain = other
GROUP BY n.counterparty, n.entries
