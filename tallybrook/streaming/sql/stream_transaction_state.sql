SELECT transaction_id, CASE WHEN list_name = 'removed' THEN 'removed' WHEN pending = 1 THEN 'pending' ELSE 'posted' END AS state,
       list_name AS last_change, page_id AS last_page_id, account_id, amount, date, change_count
FROM {{latest_changes}}
