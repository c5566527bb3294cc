WITH texts AS (
    SELECT transaction_id, {{raw_name}} AS raw_name, {{trim raw_name}} AS text, {{unmasked_base raw_name}} AS base,
           length(regexp_extract(raw_name, '\*+')) > 5 AS masked
    FROM {{unlinked}}
), prefixed AS (
    SELECT *, (
        SELECT arg_min(term, rule_id) FROM rule_entries
        WHERE rule_set = 'processor' AND NOT masked AND starts_with(upper(text), upper(term))
          AND regexp_full_match(substr(text, length(term) + 1, 1), '[\t-\r\x{85}\pZ*-]')
    ) AS prefix
    FROM texts
), steps AS (
    SELECT *, {{trim substr(text, coalesce(length(prefix) + 2, 1))}} AS step1,
           if(masked, NULL, nullif(regexp_extract(step1, '^(\d{2,5})[\t-\r\x{85}\pZ]', 1), '')) AS store_number,
           {{trim substr(step1, coalesce(length(store_number), 0) + 1)}} AS step2,
           {{trim regexp_replace(step2, '[0-9()-]{7,}', '', 'g')}} AS step3,
           {{trim regexp_replace(step3, '[\t-\r\x{85}\pZ][A-Z][A-Z]$', '')}} AS step4,
           {{trim regexp_replace(step4, '[\t-\r\x{85}\pZ]\d{5}$', '')}} AS step5,
           regexp_replace({{trim replace(step5, '*', '')}}, '[\t-\r\x{85}\pZ]+', ' ', 'g') AS step6
    FROM prefixed
), cased AS (
    SELECT *, coalesce(array_to_string(list_transform(
        regexp_extract_all(step6, '\pL+|\PL+'), lambda part: upper(part[1]) || lower(part[2:])), ''), '') AS titled
    FROM steps
)
SELECT transaction_id, raw_name,
       CASE WHEN NOT masked THEN titled WHEN length(base) > 2 THEN base ELSE raw_name END AS cleaned, prefix, store_number,
       CASE WHEN raw_name = '' THEN 'empty' WHEN masked THEN if(length(base) > 2, 'redacted_base', 'raw')
           WHEN titled = '' THEN 'raw' WHEN prefix IS NOT NULL THEN 'prefix_stripped'
           WHEN titled != raw_name THEN 'regex_cleaned' ELSE 'already_clean' END AS method,
       CASE method WHEN 'redacted_base' THEN 0.3 WHEN 'prefix_stripped' THEN 0.7 WHEN 'regex_cleaned' THEN 0.5
           WHEN 'already_clean' THEN 0.9 ELSE 0 END::DOUBLE AS confidence,
       confidence >= 0.5 AS ok
FROM cased
