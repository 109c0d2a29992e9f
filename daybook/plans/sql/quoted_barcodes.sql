-- The first barcode in each purchase's message: empty if there is none, null without a message.
SELECT *,
    regexp_extract(regexp_replace(message, 'Vegan|vegan|VEGAN', '', 'g'),
        '(?:^|[^\pL\p{Nd}\pM_])([vV][\pL\p{Nd}]{4})(?:$|[^\pL\p{Nd}\pM_])', 1) AS quoted
FROM purchases
