WITH texts AS (
    SELECT transaction_id, found_in, ' ' || upper(regexp_replace(text, '[ıſ]', '?', 'g')) || ' ' AS text
    FROM (UNPIVOT (SELECT transaction_id, merchant_name, name FROM ledger) ON merchant_name, name INTO NAME found_in VALUE text)
), hits AS MATERIALIZED (
    SELECT * FROM texts JOIN {{rule_set 'locale'}} ON contains(text, upper(term))
)
SELECT transaction_id, found_in, term, maps_to AS city, detail AS state
FROM hits
WHERE length(term) >= 5 OR regexp_matches(text, '[^A-Z]' || regexp_escape(upper(term)) || '[^A-Z]')
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY found_in, length(term) DESC, rule_id) = 1
