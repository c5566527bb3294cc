SELECT transaction_id,
       CASE WHEN transaction_id IN (SELECT transaction_id FROM {{resolve_by_rules}} WHERE status = 'review')
               THEN 'rules_failed'
           WHEN transaction_id IN (SELECT transaction_id FROM {{apply_llm_answers}} GROUP BY 1 HAVING min(status) = 'review')
               THEN 'llm_failed'
           WHEN transaction_id IN (SELECT transaction_id FROM transaction_merchants WHERE confidence < 0.5)
               THEN 'low_confidence' END AS reason,
       {{raw_name}} AS raw_name, amount, date, personal_finance_category
FROM ledger ANTI JOIN {{journal_entries 'review_queue'}} USING (transaction_id)
WHERE reason IS NOT NULL
