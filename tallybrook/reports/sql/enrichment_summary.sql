SELECT (SELECT count(*) FROM ledger) AS total_transactions, (SELECT count(*) FROM merchants) AS total_merchants,
       count(*) AS total_links, count(DISTINCT transaction_id) AS enriched_transactions,
       (SELECT count(*) FROM {{unlinked}}) AS unlinked_transactions, avg(confidence) AS avg_confidence,
       (SELECT min(date) FROM ledger) AS first_date, (SELECT max(date) FROM ledger) AS last_date
FROM transaction_merchants
