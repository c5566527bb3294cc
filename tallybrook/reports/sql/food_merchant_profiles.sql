SELECT merchant_id, merchants.name, city, count(*) AS visit_count,
       min(date) AS first_visit, max(date) AS last_visit, avg(amount) AS avg_amount
FROM transaction_merchants JOIN ledger USING (transaction_id) JOIN merchants ON merchants.id = merchant_id
WHERE source != 'google_places' AND (personal_finance_category = 'FOOD_AND_DRINK' OR merchants.category IN (
    'restaurant', 'cafe', 'bar', 'food', 'bakery', 'liquor_store', 'meal_delivery', 'meal_takeaway', 'supermarket'))
GROUP BY ALL
