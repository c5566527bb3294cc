WITH offers AS (
    SELECT merchant_id, merchant_entity_id AS offer, count(*) AS links
    FROM transaction_merchants JOIN ledger USING (transaction_id)
    WHERE merchant_id IN (SELECT id FROM merchants) AND merchant_entity_id IS NOT NULL
      AND NOT EXISTS (FROM merchants WHERE merchants.merchant_entity_id = ledger.merchant_entity_id)
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY offer ORDER BY links DESC, merchant_id) = 1
), taken AS (
    SELECT * FROM offers QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY links DESC, offer) = 1
)
SELECT id AS merchant_id, coalesce(merchant_entity_id, offer) AS merchant_entity_id,
       CASE WHEN merchant_entity_id IS NOT NULL THEN 'kept' WHEN offer IS NOT NULL THEN 'assigned' ELSE 'none' END AS outcome,
       if(outcome = 'assigned', links, NULL) AS link_count
FROM merchants LEFT JOIN taken ON merchant_id = id
