SELECT * FROM (
    SELECT line_id, {{json_text entry, '$.name'}} AS name, lower({{trim name}}) AS venue_key,
           {{json_date entry, '$.created_at'}} AS signal_date, {{json_text entry, '$.source'}} AS source,
           {{json_number entry, '$.strength'}}::DOUBLE AS strength,
           if(json_type(entry, '$.visit_count') LIKE '%BIGINT', entry ->> '$.visit_count', NULL)::BIGINT AS visit_count
    FROM {{journal_entries 'signals'}}
) WHERE venue_key != '' AND signal_date IS NOT NULL
