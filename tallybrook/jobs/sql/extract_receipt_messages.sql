WITH cut AS (
    SELECT DISTINCT batch_id, item_id, string_split(substr(payload, strpos(payload, '{')), '}') AS parts
    FROM mail_batches WHERE contains(payload, '{')
), objects AS (
    SELECT batch_id, item_id, {{json_object array_to_string(parts[:braces], '}') || '}'}} AS object
    FROM (SELECT *, unnest(range(1, len(parts))) AS braces FROM cut)
), split AS (
    SELECT batch_id, item_id, string_split({{json_text object, '$.result'}}, E'\n\nMessage ID: ')[2:] AS pieces FROM objects
), copies AS (
    SELECT *, {{trim split_part(piece, chr(10), 1)}} AS message_id,
           substr(piece, nullif(strpos(piece, '--- BODY ---'), 0) + 12) AS rest
    FROM (SELECT batch_id, item_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS position FROM split)
)
SELECT message_id, batch_id, item_id, {{trim string_split(rest, E'---\n\n')[1]}} AS body,
       count(DISTINCT batch_id) OVER (PARTITION BY message_id) AS batch_count
FROM copies
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY batch_id, position) = 1
