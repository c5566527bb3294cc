WITH alerts AS (SELECT DISTINCT alert_id, item_id, mask FROM bank_alerts),
evidence AS (
    SELECT alert_id, 'card' AS kind, a.account_id AS evidence_id, official_name, a.mask AS account_mask, subtype,
        NULL AS name, NULL AS amount, NULL AS date
    FROM alerts JOIN accounts a USING (item_id)
    WHERE a.type = 'credit'
    UNION ALL
    SELECT alert_id, 'mention', transaction_id, official_name, a.mask, subtype, l.name, l.amount, l.date
    FROM alerts JOIN accounts a USING (item_id) JOIN ledger l USING (account_id)
    WHERE alerts.mask != '' AND (contains(l.name, alerts.mask) OR contains(account_id, alerts.mask))
)
SELECT alert_id, coalesce(kind, 'none') AS kind, coalesce(evidence_id, '') AS evidence_id, mask AS alert_mask, verdict,
    official_name, account_mask, subtype, coalesce(account_mask = mask, false) AS same_mask, name, amount, date
FROM alerts JOIN {{verify_bank_alerts}} USING (alert_id) LEFT JOIN evidence USING (alert_id)
