SELECT line_id, written_at, entry, {{json_text entry, '$.transaction_id'}} AS transaction_id
FROM (SELECT *, {{json_object line}} AS entry FROM journal_lines WHERE file_name = <argument>)
WHERE entry IS NOT NULL
