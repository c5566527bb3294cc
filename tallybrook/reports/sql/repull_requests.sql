SELECT item_id, count(*) AS masked_count, min(date) AS start_date, max(date) AS end_date
FROM ledger JOIN accounts USING (account_id)
WHERE contains(ledger.name, '*') AND merchant_name IS NULL AND date BETWEEN DATE '2024-10-22' AND DATE '2026-10-22'
GROUP BY item_id
