WITH owned AS (
    SELECT run_id, confidence < 0.5 AS is_low,
           EXISTS (FROM {{journal_entries 'review_queue'}} WHERE transaction_id = link.transaction_id) AS queued
    FROM transaction_merchants link
    ASOF JOIN (SELECT started_at, max(id) AS run_id FROM enrichment_runs GROUP BY 1) ON created_at >= started_at
)
SELECT id AS run_id, status, count(owned.run_id) AS link_count, count(*) FILTER (is_low) AS low_confidence_count,
       count(*) FILTER (is_low AND NOT queued) AS not_queued_count,
       coalesce(status = 'completed', false) AND not_queued_count = 0 AS passed
FROM enrichment_runs LEFT JOIN owned ON owned.run_id = id GROUP BY id, status
