WITH texts AS (
    SELECT transaction_id, merchant_name, {{raw_name}} AS raw, {{trim merchant_name}} AS bank_name FROM <argument>
), based AS (
    SELECT *, {{unmasked_base raw}} AS base FROM texts
), expansions AS (
    SELECT based.*, {{expanded raw}} AS whole, {{expanded base}} AS beginning FROM based, {{prefix_rules 'expand_prefix'}}
), methods AS (
    SELECT *, CASE
        WHEN raw = '' THEN 'empty'
        WHEN term IS NOT NULL THEN 'mapping'
        WHEN length(merchant_name) > 2 AND NOT {{is_redacted bank_name}}
            AND NOT regexp_matches(bank_name, '^[A-Z]{2,4}[*-]') THEN 'already_clean'
        WHEN length(whole) < 2 THEN 'unresolvable'
        WHEN {{is_redacted raw}} THEN if(length(base) > 2 AND beginning != '', 'redacted_base', 'redacted')
        WHEN length(whole) > 2 THEN 'parsed'
        ELSE 'unresolvable' END AS method
    FROM expansions LEFT JOIN (FROM {{rule_set 'name_mapping'}} WHERE NOT starts_with(term, '_')) ON term = raw
)
SELECT transaction_id, method,
       CASE method WHEN 'mapping' THEN maps_to WHEN 'already_clean' THEN bank_name
           WHEN 'redacted_base' THEN beginning WHEN 'parsed' THEN whole END AS resolved_name,
       CASE method WHEN 'mapping' THEN 1.0 WHEN 'already_clean' THEN 0.95
           WHEN 'redacted_base' THEN 0.4 WHEN 'parsed' THEN 0.7 ELSE 0 END::DOUBLE AS confidence
FROM methods
