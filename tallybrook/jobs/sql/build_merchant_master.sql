WITH labelled AS (
    SELECT *, coalesce(nullif(nullif({{trim merchant_name}}, ''), 'None'), {{trim name}}, '') AS label FROM ledger
), aged AS (
    SELECT *, coalesce('entity:' || merchant_entity_id, 'name:' || nullif({{name_key label}}, '')) AS identity,
           row_number() OVER (ORDER BY date DESC NULLS LAST, transaction_id) AS age
    FROM labelled LEFT JOIN {{locale_hints}} USING (transaction_id)
), businesses AS (
    SELECT identity, arg_min(label, age) AS display_name, count(*) AS transaction_count,
           arg_min([loc_city, loc_region], age) FILTER (loc_city != '' AND loc_region != '') AS seen,
           arg_min([city, state], age) FILTER (term IS NOT NULL) AS hint
    FROM aged WHERE identity IS NOT NULL GROUP BY identity
), tiers AS (
    SELECT businesses.*, place.city, place.region, CASE
        WHEN seen IS NOT NULL THEN 'plaid'
        WHEN {{name_key businesses.display_name}} IN (SELECT term FROM {{rule_set 'national'}}) THEN 'national_skip'
        WHEN query_key IS NULL THEN 'google_fail'
        WHEN hint IS NOT NULL THEN 'name_hint+google'
        ELSE 'google_name' END AS geo_source
    FROM businesses
    LEFT JOIN {{current_places}} place ON query_key = {{name_key concat_ws(' ', businesses.display_name, hint[1], hint[2])}}
)
SELECT identity, display_name, transaction_count, geo_source,
       if(geo_source LIKE '%google%', city, seen[1]) AS city, if(geo_source LIKE '%google%', region, seen[2]) AS state
FROM tiers
