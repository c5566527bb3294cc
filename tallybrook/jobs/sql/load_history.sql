WITH latest AS {{ledger_columns {{latest_history}}}}
SELECT *, 'kept' AS outcome FROM ledger WHERE transaction_id NOT IN (SELECT transaction_id FROM latest)
UNION ALL
SELECT *, if(transaction_id IN (SELECT transaction_id FROM ledger), 'replaced', 'inserted') FROM latest
