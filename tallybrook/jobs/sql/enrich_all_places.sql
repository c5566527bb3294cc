WITH requests AS {{place_lookup_requests}}, attempts AS (
    SELECT merchant_id, 1 AS attempt, first_query AS text FROM requests
    UNION ALL SELECT merchant_id, 2, retry_query FROM requests WHERE retry_query IS NOT NULL
), place AS (
    SELECT *, true AS found FROM attempts JOIN {{current_places}} ON query_key = {{name_key text}}
    QUALIFY attempt = min(attempt) OVER (PARTITION BY merchant_id)
)
SELECT id AS merchant_id, name,
       CASE WHEN found THEN 'enriched' WHEN id IN (SELECT merchant_id FROM requests) THEN 'no_result'
           ELSE 'not_selected' END AS status,
       coalesce(derived_category, category) AS category,
       if(found, nullif(place.address, ''), merchants.address) AS address,
       if(found, place.city, merchants.city) AS city, if(found, region, state) AS state, if(found, postcode, zip) AS zip,
       coalesce(nullif(place.website, ''), merchants.website) AS website,
       if(found, 'google_places', source) AS source, if(found, 0.9, confidence) AS confidence, plaid_city, plaid_region
FROM merchants LEFT JOIN place ON place.merchant_id = id
