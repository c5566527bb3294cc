SELECT transaction_id, merchant_id, ledger.name AS raw_name, amount, date, personal_finance_category,
       merchants.name AS merchant_name, merchants.category AS merchant_category, link.confidence, match_method
FROM transaction_merchants link JOIN ledger USING (transaction_id) JOIN merchants ON merchants.id = merchant_id
WHERE contains(normalized_name, 'zentavo')
