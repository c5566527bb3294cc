WITH judged AS (
    SELECT transaction_id, date, method, resolved_name, confidence,
           if(resolved_name != '', {{name_key resolved_name}}, NULL) AS merchant_key,
           coalesce(lower(nullif(personal_finance_category, '')), 'other') AS own_category
    FROM {{verdicts {{unlinked}}}} JOIN ledger USING (transaction_id)
)
SELECT transaction_id, if(merchant_key IS NULL, 'review', 'linked') AS status, method, judged.confidence, merchant_key,
       if(merchant_key IS NOT NULL AND id IS NULL, first_value(resolved_name) OVER newest, name) AS merchant_name,
       if(merchant_key IS NOT NULL AND id IS NULL, first_value(own_category) OVER newest, category) AS category,
       merchant_key IS NOT NULL AND id IS NULL AS merchant_is_new
FROM judged LEFT JOIN merchants ON normalized_name = merchant_key
WINDOW newest AS (PARTITION BY merchant_key ORDER BY date DESC NULLS LAST, transaction_id)
