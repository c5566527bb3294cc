SELECT item_id, grain, date_trunc(grain, date)::DATE AS period_start, sum(amount)::DECIMAL(28, 2) AS total_spent,
       count(*) AS transaction_count, max(amount) AS largest_amount
FROM ledger JOIN accounts USING (account_id), (VALUES ('day'), ('week'), ('month')) grains(grain)
WHERE amount > 0 AND date IS NOT NULL GROUP BY ALL
