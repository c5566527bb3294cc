WITH landed AS {{parsed_pages}}, counts AS (
    SELECT page_id, count(*) AS entries, count(*) FILTER (coalesce(transaction_id, '') = '') AS missing
    FROM {{flatten_bank_records}} GROUP BY page_id
), chained AS (
    SELECT page_id, CASE WHEN lag(page_id) OVER feed IS NULL THEN 'first' WHEN request_cursor IS NULL THEN 'reset'
        WHEN request_cursor = lag({{json_text page, '$.next_cursor'}}) OVER feed THEN 'continues' ELSE 'gap' END AS cursor_state
    FROM landed WHERE endpoint = 'sync' AND status = 'good'
    WINDOW feed AS (PARTITION BY item_id ORDER BY page_id)
)
SELECT page_id, item_id, endpoint, deliveries, status,
       coalesce(entries, 0) AS entry_count, coalesce(missing, 0) AS missing_id_count, cursor_state
FROM landed LEFT JOIN counts USING (page_id) LEFT JOIN chained USING (page_id)
