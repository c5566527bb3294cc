SELECT transaction_id, {{mapped_category personal_finance_category}} AS mapped_category,
       coalesce(lower(nullif(personal_finance_category, '')), 'other') AS source_category, maps_to AS code_description
FROM ledger LEFT JOIN {{rule_set 'mcc'}} ON term = category_id
