SELECT category, count(DISTINCT transaction_id) AS transaction_count
FROM transaction_merchants JOIN merchants ON merchants.id = merchant_id GROUP BY category
