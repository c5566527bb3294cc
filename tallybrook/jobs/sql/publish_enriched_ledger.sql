WITH best AS (
    SELECT transaction_id, merchant_id, match_method, link.confidence,
           name AS merchant_name, category AS merchant_category, city, state
    FROM transaction_merchants link JOIN merchants ON merchants.id = merchant_id
    WHERE is_primary = 1
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY link.confidence DESC NULLS LAST, merchant_id) = 1
)
SELECT transaction_id, amount, date, ledger.name AS raw_name, best.* EXCLUDE (transaction_id), item_id, institution_name
FROM ledger LEFT JOIN best USING (transaction_id) LEFT JOIN accounts USING (account_id)
