WITH arrivals AS (
    FROM ledger
    UNION ALL BY NAME
    FROM {{judged_changes}} WHERE accepted
), states AS (
    SELECT transaction_id, page_id, fetched_at AS valid_from,
           row_number() OVER (PARTITION BY transaction_id ORDER BY page_id NULLS FIRST, list_name, position) AS turn,
           CASE WHEN list_name IS DISTINCT FROM 'removed' THEN struct_pack(
               account_id, amount, currency, date, authorized_date, name, merchant_name, category, category_id,
               pending, payment_channel, personal_finance_category, bank_merchant_id, merchant_entity_id, loc_address,
               loc_city, loc_region, loc_postal, loc_country, loc_lat, loc_lng
           ) END AS state
    FROM arrivals
), changes AS (
    SELECT *, to_json(state) AS new, lag(to_json(state)) OVER (PARTITION BY transaction_id ORDER BY turn) AS old
    FROM states QUALIFY new IS DISTINCT FROM old
)
SELECT transaction_id, (row_number() OVER history)::INT AS version,
       CASE WHEN page_id IS NULL THEN 'stored' WHEN state IS NULL THEN 'removed'
            WHEN old IS NULL THEN 'inserted' ELSE 'updated' END AS change,
       if(new IS NULL OR old IS NULL, [], [key FOR key IN json_keys(new) IF (new -> key) IS DISTINCT FROM (old -> key)])
           AS changed_columns,
       page_id, valid_from, lead(valid_from) OVER history AS valid_to,
       lead(turn) OVER history IS NULL AND state IS NOT NULL AS is_current, state.*
FROM changes
WINDOW history AS (PARTITION BY transaction_id ORDER BY turn)
