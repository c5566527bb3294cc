SELECT DISTINCT alert_id, transaction_id, item_id, alert.amount, alert.date
FROM bank_alerts alert JOIN {{judged_changes}} entry USING (item_id)
WHERE accepted AND list_name != 'removed' AND abs(entry.amount - alert.amount) < 0.02
  AND entry.date - alert.date BETWEEN 0 AND 3 AND (alert.mask IS NULL OR alert.mask = entry.mask)
