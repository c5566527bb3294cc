WITH listed AS (
    SELECT answer_id, generate_subscripts(places, 1)::INT AS position, unnest(places) AS place
    FROM (SELECT DISTINCT * FROM place_answers)
)
SELECT answer_id, position, coalesce(place.display_name, '') AS display_name,
       coalesce(place.formatted_address, '') AS address, coalesce(place.summary, '') AS summary,
       coalesce(place.hours, []) AS hours, place.rating AS rating,
       place.location.latitude AS latitude, place.location.longitude AS longitude,
       (SELECT arg_min(maps_to, list_position(place.types, term)) FROM {{rule_set 'place_type'}}) AS derived_category,
       list_filter(coalesce(place.types, []), lambda kind: list_contains([
           'restaurant', 'cafe', 'bar', 'bakery', 'meal_delivery', 'meal_takeaway', 'food', 'night_club', 'liquor_store',
           'grocery_or_supermarket', 'supermarket', 'convenience_store'], kind)) AS food_types,
       coalesce(food_types[1], 'restaurant') AS food_category,
       CASE place.price_level WHEN 'PRICE_LEVEL_FREE' THEN 0 WHEN 'PRICE_LEVEL_INEXPENSIVE' THEN 1
           WHEN 'PRICE_LEVEL_MODERATE' THEN 2 WHEN 'PRICE_LEVEL_EXPENSIVE' THEN 3
           WHEN 'PRICE_LEVEL_VERY_EXPENSIVE' THEN 4 ELSE -1 END AS price_level
FROM listed
