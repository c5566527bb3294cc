WITH visits AS (
    SELECT item_id, merchant_id, date, amount, min(date) OVER (PARTITION BY item_id, merchant_id) AS first_visit
    FROM ledger JOIN accounts USING (account_id) JOIN transaction_merchants USING (transaction_id)
    WHERE amount > 0 AND date IS NOT NULL AND is_primary = 1
)
SELECT line_id, merchant_id, item_id, name, city, state, first_visit,
       count(*) AS trip_visits, sum(amount)::DECIMAL(28, 2) AS trip_spent
FROM {{calendar_events}} JOIN visits USING (item_id) JOIN merchants ON id = merchant_id
WHERE kind = 'trip' AND category IN ('restaurant', 'cafe', 'bar', 'food')
  AND first_visit BETWEEN start_date AND end_date AND date BETWEEN start_date AND end_date
GROUP BY ALL
