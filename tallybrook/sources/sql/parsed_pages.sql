SELECT *, CASE WHEN page IS NULL THEN 'malformed' WHEN json_exists(page, '$.error') THEN 'error' ELSE 'good' END AS status
FROM (
    SELECT *, {{json_object body}} AS page
    FROM (
        SELECT page_id, item_id, endpoint, fetched_at, request_cursor, body, count(*) AS deliveries
        FROM bank_pages GROUP BY ALL
    )
)
