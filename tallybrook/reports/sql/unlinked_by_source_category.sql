SELECT coalesce(nullif(personal_finance_category, ''), 'Unknown') AS category, count(*) AS transaction_count
FROM {{unlinked}} GROUP BY 1
