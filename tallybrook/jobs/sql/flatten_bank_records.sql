WITH lists AS (
    SELECT page_id, list_name, item_id, fetched_at, json_extract(json_extract(page, '$.' || list_name), '$[*]') AS records
    FROM {{parsed_pages}}
    JOIN (VALUES ('sync', 'added'), ('sync', 'modified'), ('sync', 'removed'), ('history', 'transactions'))
        names(endpoint, list_name) USING (endpoint)
    WHERE status = 'good'
), elements AS (
    SELECT * EXCLUDE (records), unnest(records) AS element, generate_subscripts(records, 1) - 1 AS position FROM lists
), entries AS (
    SELECT *, if(list_name = 'removed', NULL, element) AS record FROM elements
)
SELECT page_id, list_name, position::INT AS position, item_id, fetched_at,
       {{json_text element, '$.transaction_id'}} AS transaction_id,
       {{json_text record, '$.account_id'}} AS account_id,
       try_cast({{json_number record, '$.amount'}} AS DECIMAL(18, 2)) AS amount,
       if(NOT json_exists(record, '$.iso_currency_code'), 'USD', {{json_text record, '$.iso_currency_code'}}) AS currency,
       {{json_date record, '$.date'}} AS date,
       {{json_date record, '$.authorized_date'}} AS authorized_date,
       {{json_text record, '$.name'}} AS name,
       {{json_text record, '$.merchant_name'}} AS merchant_name,
       nullif(json_extract_string(record, '$.category[*]'), []) AS category,
       {{json_text record, '$.category_id'}} AS category_id,
       CASE WHEN list_name = 'removed' THEN NULL WHEN json_extract(record, '$.pending') = 'true' THEN 1 ELSE 0 END AS pending,
       {{json_text record, '$.payment_channel'}} AS payment_channel,
       {{json_text record, '$.personal_finance_category.primary'}} AS personal_finance_category,
       {{json_text record, '$.merchant_id'}} AS bank_merchant_id,
       {{json_text record, '$.merchant_entity_id'}} AS merchant_entity_id,
       {{json_text record, '$.location.address'}} AS loc_address,
       {{json_text record, '$.location.city'}} AS loc_city,
       {{json_text record, '$.location.region'}} AS loc_region,
       {{json_text record, '$.location.postal_code'}} AS loc_postal,
       {{json_text record, '$.location.country'}} AS loc_country,
       {{json_number record, '$.location.lat'}}::DOUBLE AS loc_lat,
       {{json_number record, '$.location.lon'}}::DOUBLE AS loc_lng,
       {{json_text record, '$.website'}} AS website,
       {{json_text record, '$.logo_url'}} AS logo_url,
       from_json(json_extract(record, '$.counterparties'), '[{"name": "VARCHAR", "type": "VARCHAR"}]') AS counterparties
FROM entries
