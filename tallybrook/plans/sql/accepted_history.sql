SELECT * FROM {{history_entries}} entry
WHERE transaction_id != '' AND date BETWEEN DATE '2024-10-22' AND DATE '2026-10-22'
  AND EXISTS (FROM accounts WHERE account_id = entry.account_id AND item_id = entry.item_id)
