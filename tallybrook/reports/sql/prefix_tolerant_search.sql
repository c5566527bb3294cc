SELECT * FROM (
    SELECT transaction_id, name, amount, date,
           transaction_id IN (
               SELECT transaction_id FROM transaction_merchants JOIN merchants ON merchants.id = merchant_id
               WHERE contains(normalized_name, 'emberquill')) AS by_merchant,
           contains({{name_key stripped}}, 'emberquill') AS by_descriptor
    FROM ledger JOIN {{clean_descriptors}} USING (transaction_id)
) WHERE by_merchant OR by_descriptor
