WITH compared AS (
    SELECT transaction_id, ledger.amount AS ledger_amount, bank.amount AS bank_amount,
           list_where(['amount', 'date', 'name', 'pending'], [
               ledger.amount IS DISTINCT FROM bank.amount, ledger.date IS DISTINCT FROM bank.date,
               ledger.name IS DISTINCT FROM bank.name, ledger.pending IS DISTINCT FROM bank.pending]) AS differing,
           CASE WHEN ledger.account_id IS NULL THEN 'missing_in_ledger'
               WHEN bank.page_id IS NOT NULL THEN 'differs'
               WHEN ledger.date BETWEEN DATE '2024-10-22' AND DATE '2026-10-22' AND ledger.account_id IN (
                   SELECT account_id FROM accounts WHERE item_id IN (SELECT item_id FROM {{accepted_history}})
               ) THEN 'missing_at_bank' END AS finding
    FROM ledger FULL JOIN {{latest_history}} bank USING (transaction_id)
)
SELECT transaction_id, finding, if(finding = 'differs', differing, []) AS changed_columns, ledger_amount, bank_amount
FROM compared WHERE finding != 'differs' OR finding = 'differs' AND len(differing) > 0
