WITH parted AS (
    SELECT {{name_key name}} AS whole,
           regexp_extract({{trim name}}, '(?s)^(.*?)[\t-\r\x{85}\pZ*-](.*)', ['word', 'rest']) AS parts
    FROM ledger
), processors AS (
    SELECT 'processor' AS rule_set, upper(parts.word) AS term, NULL::VARCHAR AS maps_to,
           count(DISTINCT normalized_name) FILTER (whole NOT IN (SELECT normalized_name FROM merchants)) AS support,
           count(*) AS transaction_count
    FROM parted
    LEFT JOIN (SELECT DISTINCT normalized_name FROM merchants) ON normalized_name = nullif({{name_key parts.rest}}, '')
    WHERE parts.word != '' GROUP BY 2
), codes AS (
    SELECT 'mcc', category_id, label, count(label), (sum(count(*)) OVER (PARTITION BY category_id))::BIGINT
    FROM (SELECT category_id, nullif(category[-1], '') AS label FROM ledger WHERE category_id != '')
    GROUP BY category_id, label
    QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY count(label) DESC, label) = 1
)
SELECT *, EXISTS (
    FROM rule_entries stored
    WHERE stored.rule_set = derived.rule_set AND derived.term = if(stored.rule_set = 'mcc', stored.term, upper(stored.term))
) AS is_known
FROM (FROM processors UNION ALL FROM codes) derived WHERE support >= 3
