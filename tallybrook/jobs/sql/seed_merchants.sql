WITH named AS (
    SELECT transaction_id, date, {{name_key merchant_name}} AS merchant_key, {{trim merchant_name}} AS spelling,
           {{mapped_category personal_finance_category}} AS mapped
    FROM ledger WHERE merchant_name != 'None' AND merchant_key != ''
)
SELECT transaction_id, merchant_key,
       if(id IS NULL, first_value(spelling) OVER newest, name) AS merchant_name,
       if(id IS NULL, first_value(mapped) OVER newest, category) AS category,
       id IS NULL AS merchant_is_new,
       NOT EXISTS (
           FROM transaction_merchants link WHERE link.transaction_id = named.transaction_id AND merchant_id = merchants.id
       ) AS link_is_new
FROM named LEFT JOIN merchants ON normalized_name = merchant_key
WINDOW newest AS (PARTITION BY merchant_key ORDER BY date DESC NULLS LAST, transaction_id)
