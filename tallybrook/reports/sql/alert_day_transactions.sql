SELECT alert_id,
       row_number() OVER (PARTITION BY alert_id ORDER BY abs(amount) DESC NULLS LAST, transaction_id)::INT AS rank,
       transaction_id, mask, amount, ledger.name, merchant_name, pending
FROM (SELECT DISTINCT alert_id, item_id, date FROM bank_alerts)
JOIN accounts USING (item_id) JOIN ledger USING (account_id, date)
QUALIFY rank <= 5
