SELECT month_start, mapped AS category, sum(amount)::DECIMAL(28, 2) AS total_spent,
       count(*) AS transaction_count, count(DISTINCT account_id) AS account_count
FROM (SELECT *, date_trunc('month', date)::DATE AS month_start, {{mapped_category personal_finance_category}} AS mapped FROM ledger)
WHERE amount > 0 AND date IS NOT NULL AND transaction_id IN (
    SELECT transaction_id FROM transaction_merchants JOIN merchants ON merchants.id = merchant_id
    WHERE is_primary = 1 AND contains(normalized_name, 'zentavo'))
GROUP BY 1, 2
