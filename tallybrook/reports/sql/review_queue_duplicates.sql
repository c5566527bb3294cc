SELECT transaction_id, count(*) AS times_queued, min(written_at) AS first_queued_at, max(written_at) AS last_queued_at,
       transaction_id IN (SELECT transaction_id FROM transaction_merchants) AS is_linked
FROM {{journal_entries 'review_queue'}} WHERE transaction_id != '' GROUP BY transaction_id HAVING count(*) > 1
