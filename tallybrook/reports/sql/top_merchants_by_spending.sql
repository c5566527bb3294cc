SELECT row_number() OVER (ORDER BY total_spent DESC, merchant_id)::INT AS position, *
FROM (
    SELECT merchant_id, merchants.name, merchants.category, city, sum(amount)::DECIMAL(28, 2) AS total_spent,
           count(*) AS transaction_count, min(date) AS first_seen, max(date) AS last_seen, avg(link.confidence) AS avg_confidence
    FROM transaction_merchants link JOIN ledger USING (transaction_id) JOIN merchants ON merchants.id = merchant_id
    WHERE is_primary = 1 AND amount > 0 GROUP BY ALL
) QUALIFY position <= 30
