WITH heard AS (SELECT item_id, max(fetched_at) AS last_change_at FROM {{judged_changes}} GROUP BY item_id), held AS (
    SELECT item_id, min(institution_name) AS institution_name, count(transaction_id) AS transaction_count,
           min(date) AS first_date, max(date) AS last_date, (DATE '2026-10-22' - max(date))::INT AS lag_days
    FROM accounts LEFT JOIN {{sync_ledger}} USING (account_id) GROUP BY item_id
)
SELECT held.*, last_date IS NULL OR lag_days > 3 AS is_stale,
       last_change_at, last_change_at IS NULL OR last_change_at < TIMESTAMP '2026-10-19' AS is_silent
FROM held LEFT JOIN heard USING (item_id)
