SELECT * FROM ledger WHERE transaction_id NOT IN (SELECT transaction_id FROM transaction_merchants)
