SELECT row_number() OVER (ORDER BY date DESC, transaction_id, merchant_id)::INT AS position,
       transaction_id, merchant_id, ledger.name AS raw_name, amount, date, personal_finance_category,
       merchants.name AS merchant_name, merchants.category AS merchant_category, city, state, link.confidence, match_method
FROM transaction_merchants link JOIN ledger USING (transaction_id) JOIN merchants ON merchants.id = merchant_id
WHERE merchants.category = 'restaurant' AND date >= DATE '2026-01-01'
QUALIFY position <= 50
