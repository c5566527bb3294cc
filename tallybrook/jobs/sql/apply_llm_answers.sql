WITH replies AS (
    SELECT line_id, transaction_id, {{trim {{json_text entry, '$.answer'}}}} AS answer,
           {{json_text entry, '$.personal_finance_category'}} AS bank_category
    FROM {{journal_entries 'llm_answers'}} WHERE transaction_id != ''
), unquoted AS (
    SELECT *, trim(trim({{trim split_part(answer, chr(10), 1)}}, '"'), '''') AS said FROM replies
), named AS (
    SELECT *, if(length(answer) >= 2 AND upper(said) NOT IN ('', 'UNKNOWN'), said, NULL) AS business_name,
           {{wide_key business_name}} AS merchant_key, {{mapped_category bank_category}} AS mapped
    FROM unquoted
)
SELECT line_id, transaction_id, if(business_name IS NULL, 'review', 'linked') AS status, business_name, merchant_key,
       if(id IS NULL, first_value(business_name) OVER earliest, name) AS merchant_name,
       if(id IS NULL AND merchant_key IS NOT NULL, first_value(mapped) OVER earliest, category) AS category,
       if(merchant_key IS NOT NULL, id IS NULL, NULL) AS merchant_is_new,
       CASE WHEN merchant_key IS NOT NULL THEN
           line_id > min(line_id) OVER (PARTITION BY transaction_id, merchant_key) OR EXISTS (
               FROM transaction_merchants link WHERE link.transaction_id = named.transaction_id AND merchant_id = merchants.id
           ) END AS replaces_link
FROM named LEFT JOIN merchants ON normalized_name = merchant_key
WINDOW earliest AS (PARTITION BY merchant_key ORDER BY line_id)
