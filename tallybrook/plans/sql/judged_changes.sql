SELECT entry.*, accounts.mask,
       coalesce(transaction_id != '' AND (list_name = 'removed' OR accounts.account_id IS NOT NULL), false) AS accepted
FROM {{flatten_bank_records}} entry
LEFT JOIN accounts ON accounts.account_id = entry.account_id AND accounts.item_id = entry.item_id
WHERE list_name != 'transactions'
