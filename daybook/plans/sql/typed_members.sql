SELECT member_id, parsed_date AS as_of, affiliated, member_no, surname, other_names
FROM members LEFT JOIN date_texts ON raw_text = members.as_of
