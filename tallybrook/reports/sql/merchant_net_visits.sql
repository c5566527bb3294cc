SELECT merchant_id, merchants.name, sum(amount)::DECIMAL(28, 2) AS net_total, count(*) AS visits
FROM transaction_merchants JOIN ledger USING (transaction_id) JOIN merchants ON merchants.id = merchant_id
WHERE is_primary = 1 GROUP BY ALL
