SELECT account_id, date, amount, {{name_key {{raw_name}}}} AS name_key, count(*) AS charge_count,
       list(transaction_id ORDER BY transaction_id) AS transaction_ids, (amount * (count(*) - 1))::DECIMAL(28, 2) AS excess_amount
FROM ledger WHERE pending = 0 AND amount > 0 AND date IS NOT NULL AND name_key != ''
GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
