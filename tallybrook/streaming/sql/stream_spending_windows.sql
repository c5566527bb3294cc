SELECT grain, date_trunc(grain, date)::DATE AS window_start, mapped AS category,
       sum(amount)::DECIMAL(28, 2) AS total_spent, count(*) AS transaction_count
FROM (SELECT *, {{mapped_category personal_finance_category}} AS mapped FROM ledger), (VALUES ('day'), ('week')) grains(grain)
WHERE amount > 0 AND date IS NOT NULL GROUP BY 1, 2, 3
