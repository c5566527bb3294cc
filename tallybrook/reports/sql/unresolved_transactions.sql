SELECT transaction_id, name, merchant_name, amount, date, personal_finance_category, category FROM {{unlinked}}
