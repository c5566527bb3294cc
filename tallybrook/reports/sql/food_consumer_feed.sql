WITH fed AS (
    SELECT transaction_id, if(category IN ('restaurant', 'cafe', 'bar', 'food'), 'dining', 'grocery') AS feed, merchant_id, name
    FROM transaction_merchants JOIN merchants ON merchants.id = merchant_id
    WHERE category IN ('restaurant', 'cafe', 'bar', 'food', 'grocery', 'supermarket', 'food_store')
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY feed, merchant_id) = 1
)
SELECT transaction_id, coalesce(feed, 'fallback') AS feed, account_id, amount, date, merchant_id,
       if(fed.feed IS NULL, merchant_name, fed.name) AS merchant_name
FROM ledger LEFT JOIN fed USING (transaction_id)
WHERE fed.feed IS NOT NULL OR personal_finance_category = 'FOOD_AND_DRINK'
