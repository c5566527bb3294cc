SELECT * FROM (
    SELECT line_id, {{json_text entry, '$.item_id'}} AS item_id, {{json_text entry, '$.kind'}} AS kind,
           {{json_text entry, '$.title'}} AS title,
           {{json_date entry, '$.start_date'}} AS start_date, {{json_date entry, '$.end_date'}} AS end_date
    FROM {{journal_entries 'calendar'}}
) WHERE item_id IS NOT NULL AND start_date <= end_date
