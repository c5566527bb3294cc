SELECT institution_name, count(*) AS transaction_count, count(DISTINCT item_id) AS connection_count,
       min(date) AS first_date, max(date) AS last_date
FROM ledger JOIN accounts USING (account_id) GROUP BY institution_name
