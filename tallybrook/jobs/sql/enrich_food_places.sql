WITH profiles AS (
    SELECT *, lower(name) IN {{known_venue_names}} AS known FROM {{food_merchant_profiles}}
), looked_up AS (
    SELECT profiles.* EXCLUDE (city), place.*, query_key IS NOT NULL AS found
    FROM profiles LEFT JOIN {{current_places}} place ON NOT known AND query_key = {{name_key concat_ws(' ', name, profiles.city)}}
)
SELECT merchant_id, visit_count, CASE WHEN known THEN 'known' WHEN found THEN 'enriched' ELSE 'no_result' END AS status,
       food_category AS category, price_level, rating, address, city, region AS state, postcode AS zip,
       if(display_name = '', name, display_name) AS venue_name,
       if(found, 'item-' || left(replace(replace(lower(name), ' ', '-'), '''', ''), 30), NULL) AS venue_id,
       if(found, least(0.5 + 0.05::DOUBLE * visit_count, 1), NULL) AS strength
FROM looked_up
