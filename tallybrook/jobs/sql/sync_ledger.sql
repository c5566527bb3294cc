WITH latest AS {{latest_changes}}
SELECT * FROM ledger WHERE transaction_id NOT IN (SELECT transaction_id FROM latest)
UNION ALL
{{ledger_columns latest WHERE list_name != 'removed'}}
