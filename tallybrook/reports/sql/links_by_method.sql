SELECT match_method, count(*) AS link_count FROM transaction_merchants GROUP BY match_method
