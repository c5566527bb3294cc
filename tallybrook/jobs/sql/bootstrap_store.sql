WITH loaded AS {{latest_history}}, seeded AS (
    SELECT 1 AS stage, transaction_id, date, amount, {{trim merchant_name}} AS name,
           {{mapped_category personal_finance_category}} AS category, 'plaid_merchant_name' AS source, 1::DOUBLE AS confidence
    FROM loaded WHERE merchant_name != 'None' AND {{name_key merchant_name}} != ''
), ruled AS (
    SELECT 2, transaction_id, date, amount, resolved_name,
           coalesce(lower(nullif(personal_finance_category, '')), 'other'), method, confidence
    FROM {{verdicts loaded}} JOIN loaded USING (transaction_id)
    WHERE resolved_name != '' AND transaction_id NOT IN (SELECT transaction_id FROM seeded)
)
SELECT normalized_name, name, category, source, confidence, count(*) OVER merchant AS link_count,
       sum(if(amount > 0, amount, 0)) OVER merchant::DECIMAL(28, 2) AS total_spent
FROM (SELECT *, {{name_key name}} AS normalized_name FROM (FROM seeded UNION ALL FROM ruled))
WINDOW merchant AS (PARTITION BY normalized_name)
QUALIFY row_number() OVER (merchant ORDER BY stage, date DESC NULLS LAST, transaction_id) = 1
