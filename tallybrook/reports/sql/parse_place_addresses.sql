WITH split AS (
    SELECT formatted_address, list_transform(string_split(formatted_address, ','), lambda piece: {{trim piece}}) AS pieces
    FROM (SELECT DISTINCT unnest(places).formatted_address AS formatted_address FROM place_answers)
    WHERE formatted_address IS NOT NULL
), marked AS (
    SELECT *,
           list_filter(range(2, len(pieces) + 1), lambda i: {{is_plain pieces[i - 1]}}
               AND regexp_full_match(pieces[i], '[A-Z]{2}[\t-\r\x{85}\pZ]+\d{5}(-\d{4})?'))[1] AS zip_piece,
           regexp_extract(pieces[-2], '[\t-\r\x{85}\pZ]([A-Z]{1,2}\d[\dA-Z]?[\t-\r\x{85}\pZ]*\d[A-Z]{2})$', 1) AS uk_code,
           pieces[-1] IN ('UK', 'United Kingdom') AS is_uk
    FROM split
), parsed AS (
    SELECT formatted_address, CASE
        WHEN zip_piece IS NOT NULL
            THEN [pieces[zip_piece - 1], pieces[zip_piece][:2], regexp_extract(pieces[zip_piece], '[\d-]+')]
        WHEN pieces[-1] IN ('USA', 'US') AND regexp_full_match(pieces[-2], '[A-Z]{2}') AND {{is_plain pieces[-3]}}
            THEN [pieces[-3], pieces[-2]]
        WHEN is_uk AND len(pieces) >= 4 AND uk_code != '' THEN [pieces[-3], 'UK', uk_code]
        WHEN is_uk AND len(pieces) >= 3 AND {{is_plain pieces[-2]}} THEN [pieces[-2], 'UK']
        WHEN regexp_full_match(pieces[-1], '[A-Za-z\t-\r\x{85}\pZ]+') AND {{is_plain pieces[-2]}}
            AND lower(pieces[-1]) != lower(pieces[-2]) THEN [pieces[-2], pieces[-1]]
        END AS parts
    FROM marked
)
SELECT formatted_address, parts[1] AS city, parts[2] AS region, parts[3] AS postcode FROM parsed
