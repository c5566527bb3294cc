SELECT query_key, places[1].website AS website, attributes.*, parts.city, parts.region, parts.postcode
FROM (
    SELECT {{name_key query_text}} AS query_key, answer_id, places FROM place_answers
    QUALIFY row_number() OVER (PARTITION BY query_key ORDER BY answer_id DESC) = 1
) newest
JOIN {{place_attributes}} attributes ON attributes.answer_id = newest.answer_id AND attributes.position = 1
LEFT JOIN {{parse_place_addresses}} parts ON parts.formatted_address = attributes.address
