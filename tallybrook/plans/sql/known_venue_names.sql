SELECT name FROM (
    SELECT lower({{trim {{json_text entry, field}}}}) AS name
    FROM {{journal_entries 'venue_items'}}, (VALUES ('$.name'), ('$.normalized_name'), ('$.venue_name')) fields(field)
) WHERE name != ''
