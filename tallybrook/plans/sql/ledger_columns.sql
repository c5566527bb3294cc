SELECT transaction_id, account_id, amount, currency, date, authorized_date, name, merchant_name, category, category_id,
       pending, payment_channel, personal_finance_category, bank_merchant_id, merchant_entity_id,
       loc_address, loc_city, loc_region, loc_postal, loc_country, loc_lat, loc_lng
FROM <argument>
