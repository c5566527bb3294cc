SELECT merchants.category, count(*) AS link_count,
       count(DISTINCT transaction_id) AS transactions, count(DISTINCT account_id) AS accounts
FROM transaction_merchants JOIN ledger USING (transaction_id) JOIN merchants ON merchants.id = merchant_id
GROUP BY merchants.category
