WITH pull AS (
    SELECT * FROM {{history_entries}}
    WHERE coalesce(loc_address, loc_city, loc_region, loc_postal, loc_country, loc_lat::TEXT, loc_lng::TEXT) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY page_id DESC, position DESC) = 1
), earlier AS (
    SELECT transaction_id, bank_merchant_id, COLUMNS('^loc_') FROM ledger
), filled AS (
    SELECT transaction_id,
           coalesce(pull.bank_merchant_id, earlier.bank_merchant_id) AS bank_merchant_id,
           coalesce(pull.loc_address, earlier.loc_address) AS loc_address,
           coalesce(pull.loc_city, earlier.loc_city) AS loc_city,
           coalesce(pull.loc_region, earlier.loc_region) AS loc_region,
           coalesce(pull.loc_postal, earlier.loc_postal) AS loc_postal,
           coalesce(pull.loc_country, earlier.loc_country) AS loc_country,
           coalesce(pull.loc_lat, earlier.loc_lat) AS loc_lat,
           coalesce(pull.loc_lng, earlier.loc_lng) AS loc_lng
    FROM earlier LEFT JOIN pull USING (transaction_id)
)
SELECT *, transaction_id IN (SELECT transaction_id FROM (FROM filled EXCEPT FROM earlier)) AS changed FROM filled
