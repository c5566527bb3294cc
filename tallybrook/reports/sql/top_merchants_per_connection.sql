SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY total_spent DESC, merchant_id)::INT AS rank,
       merchant_id, name, total_spent, transaction_count,
       total_spent::DOUBLE / sum(total_spent) OVER (PARTITION BY item_id) AS share
FROM (
    SELECT item_id, merchant_id, merchants.name, sum(amount)::DECIMAL(28, 2) AS total_spent, count(*) AS transaction_count
    FROM transaction_merchants JOIN ledger USING (transaction_id) JOIN accounts USING (account_id)
    JOIN merchants ON merchants.id = merchant_id
    WHERE is_primary = 1 AND amount > 0 GROUP BY ALL
) QUALIFY rank <= 5
