WITH spans AS {{calendar_events}}, days AS (
    SELECT line_id, date, sum(amount) AS spent, count(*) AS transactions
    FROM spans JOIN accounts USING (item_id) JOIN ledger USING (account_id)
    WHERE amount > 0 AND date BETWEEN start_date AND end_date GROUP BY ALL
)
SELECT line_id, item_id, kind, title, start_date, end_date,
       coalesce(sum(spent), 0)::DECIMAL(28, 2) AS total_spent, coalesce(sum(transactions), 0)::BIGINT AS transaction_count,
       first(date ORDER BY spent DESC, date) AS peak_date
FROM spans LEFT JOIN days USING (line_id) GROUP BY ALL
