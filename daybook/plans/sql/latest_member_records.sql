SELECT * FROM typed_members
WINDOW member AS (PARTITION BY member_id)
QUALIFY count(as_of) OVER member = count(*) OVER member AND as_of = max(as_of) OVER member
