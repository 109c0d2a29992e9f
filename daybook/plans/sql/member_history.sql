WITH daily AS (
    SELECT *, [affiliated, member_no, surname, other_names] AS details FROM typed_members
    WHERE member_id IS NOT NULL AND as_of IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY member_id, as_of
        ORDER BY member_no DESC, affiliated DESC, surname DESC, other_names DESC) = 1
), changes AS (
    SELECT * FROM daily
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY member_id ORDER BY as_of)
)
SELECT member_id, (row_number() OVER member)::INT AS version, as_of AS valid_from,
    lead(as_of) OVER member AS valid_to, affiliated, member_no, surname, other_names
FROM changes
WINDOW member AS (PARTITION BY member_id ORDER BY as_of)
