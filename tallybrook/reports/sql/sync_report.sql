WITH feeds AS (
    SELECT item_id, count(*) FILTER (status = 'good') AS good_pages, count(*) FILTER (status != 'good') AS bad_pages,
           first({{json_text page, '$.next_cursor'}} ORDER BY page_id DESC) FILTER (status = 'good') AS last_cursor
    FROM {{parsed_pages}} WHERE endpoint = 'sync' GROUP BY item_id
)
SELECT item_id, good_pages, bad_pages,
       count(*) FILTER (accepted AND list_name = 'added') AS added,
       count(*) FILTER (accepted AND list_name = 'modified') AS modified,
       count(*) FILTER (accepted AND list_name = 'removed') AS removed,
       count(*) FILTER (NOT accepted) AS rejected, last_cursor
FROM feeds LEFT JOIN {{judged_changes}} USING (item_id) GROUP BY ALL
