WITH missed AS (
    SELECT transaction_id, account_id, amount, date, name, merchant_name,
           if(merchant_name != '' AND (coalesce(name, '') = '' OR starts_with(name, '*')), merchant_name, name) AS label
    FROM {{history_entries}}
    WHERE transaction_id != '' AND transaction_id NOT IN (SELECT transaction_id FROM ledger)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY page_id, position DESC) = 1
)
SELECT *, merchant_key IS NOT NULL AND merchant_key NOT IN (SELECT normalized_name FROM merchants) AS merchant_is_new
FROM (SELECT *, nullif({{name_key label}}, '') AS merchant_key FROM missed)
