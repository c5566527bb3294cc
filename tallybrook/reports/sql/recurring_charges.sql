WITH pairs AS (
    SELECT account_id, merchant_id, list_sort(list(DISTINCT date)) AS days, sum(amount)::DECIMAL(28, 2) AS total_spent,
           first(amount ORDER BY date DESC, amount DESC) AS last_amount
    FROM ledger JOIN transaction_merchants USING (transaction_id)
    WHERE pending = 0 AND amount > 0 AND date IS NOT NULL AND is_primary = 1 GROUP BY ALL
)
SELECT account_id, merchant_id, len(days) AS charge_days,
       len(list_filter(range(1, len(days)), lambda i: days[i + 1] - days[i] BETWEEN 26 AND 35)) AS monthly_gaps,
       days[1] AS first_date, days[-1] AS last_date, total_spent, last_amount
FROM pairs WHERE charge_days >= 3 AND 4 * monthly_gaps >= 3 * (charge_days - 1)
