WITH alerts AS (SELECT DISTINCT * FROM bank_alerts), evidence AS (
    SELECT alert_id,
           first(transaction_id ORDER BY abs(ledger.amount - alerts.amount), transaction_id) FILTER (
               abs(ledger.amount - alerts.amount) < 0.02 AND ledger.date = alerts.date
               AND (alerts.mask IS NULL OR alerts.mask = accounts.mask)) AS transaction_id,
           max(ledger.date) AS ledger_last_date,
           count(*) FILTER (abs(ledger.amount - alerts.amount) < 0.02) AS amount_matches,
           count(*) FILTER (ledger.date = alerts.date) AS same_day_count,
           count(*) FILTER (accounts.mask = alerts.mask) > 0 AS mask_known
    FROM alerts LEFT JOIN accounts USING (item_id) LEFT JOIN ledger USING (account_id) GROUP BY alert_id
)
SELECT alert_id,
       CASE WHEN item_id IS NULL OR amount IS NULL OR date IS NULL THEN 'incomplete'
           WHEN transaction_id IS NOT NULL THEN 'confirmed'
           WHEN coalesce(ledger_last_date < date, true) THEN 'stale_ledger'
           WHEN mask IS NOT NULL AND NOT mask_known THEN 'mask_mismatch' ELSE 'not_found' END AS verdict,
       transaction_id, ledger_last_date, amount_matches, same_day_count, mask_known
FROM alerts JOIN evidence USING (alert_id)
