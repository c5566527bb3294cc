WITH records AS (
    SELECT *, row_number() OVER (
        ORDER BY page_id DESC NULLS LAST, list_name DESC, position DESC, date DESC NULLS LAST, transaction_id) AS age
    FROM (FROM {{flatten_bank_records}} WHERE list_name != 'removed' UNION ALL BY NAME FROM ledger)
), newest AS (
    SELECT merchant_id AS id,
        arg_min(bank_merchant_id, age) FILTER (bank_merchant_id != '') AS bank_id,
        arg_min(website, age) FILTER (website != '') AS bank_website,
        arg_min(logo_url, age) FILTER (logo_url != '') AS logo,
        min(age) FILTER (loc_lat IS NOT NULL AND loc_lng IS NOT NULL) AS located_age
    FROM records JOIN transaction_merchants USING (transaction_id)
    GROUP BY merchant_id
)
SELECT id AS merchant_id, bank_id AS plaid_merchant_id, coalesce(bank_website, nullif(m.website, '')) AS website,
    CASE WHEN bank_website IS NOT NULL THEN 'bank' WHEN m.website != '' THEN 'stored' END AS website_source,
    logo AS logo_url, loc_postal AS plaid_postal, loc_country AS plaid_country,
    loc_lat AS plaid_lat, loc_lng AS plaid_lng
FROM merchants m LEFT JOIN newest USING (id) LEFT JOIN records ON age = located_age
