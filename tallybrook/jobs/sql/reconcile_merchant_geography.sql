WITH chosen AS (
    SELECT merchant_id, nullif(loc_city, '') AS seen_city, nullif(loc_region, '') AS seen_region,
           seen_city IS NOT NULL AND seen_region IS NOT NULL AS complete
    FROM transaction_merchants JOIN ledger USING (transaction_id)
    WHERE loc_city != '' OR loc_region != ''
    QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY complete DESC, date DESC NULLS LAST, transaction_id) = 1
)
SELECT id AS merchant_id,
       CASE complete WHEN true THEN 'overridden' WHEN false THEN 'provenance_only' ELSE 'unchanged' END AS outcome,
       if(complete, seen_city, city) AS city, if(complete, seen_region, state) AS state,
       if(complete IS NULL, plaid_city, seen_city) AS plaid_city,
       if(complete IS NULL, plaid_region, seen_region) AS plaid_region,
       if(complete, 'plaid', geo_source) AS geo_source
FROM merchants LEFT JOIN chosen ON merchant_id = id
