SELECT alert_id, transaction_id, (ledger.amount - alert.amount)::DECIMAL(18, 2) AS amount_gap,
       (ledger.date - alert.date)::INT AS day_gap, coalesce(accounts.mask = alert.mask, false) AS same_mask
FROM (SELECT DISTINCT * FROM bank_alerts) alert JOIN accounts USING (item_id) JOIN ledger USING (account_id)
WHERE abs(ledger.amount - alert.amount) < 0.02
