WITH visited AS (
    SELECT merchant_id, count(DISTINCT transaction_id) AS visit_count
    FROM transaction_merchants JOIN ledger USING (transaction_id) WHERE pending = 0 GROUP BY 1
), chosen AS (
    SELECT *, {{trim name}} AS text FROM visited JOIN merchants ON id = merchant_id
    WHERE source IS DISTINCT FROM 'google_places' AND coalesce(category, '') NOT IN (
        'transfer', 'transfer_in', 'transfer_out', 'income', 'bank_fees', 'loan_payments', 'loan_disbursements',
        'rent_and_utilities')
), unprefixed AS (
    SELECT chosen.*, regexp_replace(text, coalesce(list_filter(rules, lambda rule: regexp_matches(text, rule[1]))[1][1], '^'), '')
        AS rest
    FROM chosen, {{prefix_rules 'lookup_prefix'}}
)
SELECT merchant_id, visit_count,
       coalesce(nullif({{trim regexp_replace(rest, '[\t-\r\x{85}\pZ][A-Z]{1,4}$', '')}}, ''), name) AS lookup_name,
       if(regexp_full_match(city, '\D+'), city, NULL) AS city_hint,
       concat_ws(' ', lookup_name, city_hint) AS first_query, if(city_hint IS NULL, NULL, lookup_name) AS retry_query
FROM unprefixed
