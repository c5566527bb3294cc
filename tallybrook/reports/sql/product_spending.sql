SELECT item_id, plu_upc, min(product_name) AS product_name, sum(price)::DECIMAL(28, 2) AS total_spent,
       count(*) AS line_count, count(DISTINCT message_id) AS receipt_count, sum(weight_lb) AS total_weight_lb,
       min(bought) AS first_bought, max(bought) AS last_bought,
       (max(bought) - min(bought)) / nullif(count(DISTINCT bought) - 1, 0) AS mean_days_between
FROM {{parse_receipt_lines}} JOIN (SELECT *, {{receipt_date}} AS bought FROM {{extract_receipt_messages}}) USING (message_id)
GROUP BY item_id, plu_upc
