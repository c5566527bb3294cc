SELECT plu_upc, min(product_name) AS product_name, count(*) AS line_count
FROM {{parse_receipt_lines}}
WHERE length(plu_upc) >= 10 AND plu_upc NOT IN (SELECT term FROM {{rule_set 'product'}})
GROUP BY plu_upc
