SELECT state, count(*) AS merchant_count, sum(links)::BIGINT AS link_count,
       first(id ORDER BY links DESC, id) AS top_merchant_id, first(name ORDER BY links DESC, id) AS top_merchant_name
FROM merchants JOIN (SELECT merchant_id, count(*) AS links FROM transaction_merchants GROUP BY 1) ON merchant_id = id
GROUP BY state
