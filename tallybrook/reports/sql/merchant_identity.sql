SELECT transaction_id, coalesce(by_entity, by_name) AS merchant_id,
       CASE WHEN by_entity IS NOT NULL THEN 'entity' WHEN by_name IS NOT NULL THEN 'name' ELSE 'none' END AS matched_by
FROM (
    SELECT transaction_id,
           (SELECT min(id) FROM merchants WHERE merchant_entity_id = keyed.merchant_entity_id) AS by_entity,
           (SELECT min(id) FROM merchants WHERE normalized_name = nullif(own_key, '')) AS by_name
    FROM (SELECT *, {{name_key coalesce(nullif(merchant_name, ''), name)}} AS own_key FROM ledger) keyed
)
