SELECT message_id, line_no, transaction_id, receipt_number, plu_upc, product_name, maps_to AS brand,
       coalesce(detail, department) AS category, department, price, tax_code, quantity, unit_price, weight_lb, price_per_lb,
       (weight_lb IS NOT NULL)::INT AS is_bulk,
       list_has_any(string_split(product_name, ' '), ['ORG', 'ORGANIC'])::INT AS is_organic,
       receipt_date AS source_receipt_date, match_method, match_confidence, store_name AS merchant_name
FROM {{parse_receipt_lines}} JOIN {{match_receipts}} USING (message_id)
LEFT JOIN {{rule_set 'product'}} ON term = plu_upc AND length(term) >= 10
