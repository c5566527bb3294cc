WITH shopping AS (
    SELECT transaction_id, item_id, date, loc_city, loc_region
    FROM ledger JOIN accounts USING (account_id) WHERE payment_channel = 'in store'
), siblings AS (
    SELECT DISTINCT merchant_id, sibling.transaction_id, sibling.loc_city, sibling.loc_region
    FROM transaction_merchants JOIN shopping own USING (transaction_id)
    JOIN shopping sibling ON sibling.item_id = own.item_id AND sibling.date = own.date
    WHERE sibling.loc_city != '' AND sibling.loc_region != '' AND merchant_id NOT IN (
        SELECT merchant_id FROM transaction_merchants JOIN ledger USING (transaction_id)
        WHERE loc_city != '' AND loc_region != '')
)
SELECT merchant_id, loc_city AS city, loc_region AS state, votes,
       sum(votes) OVER (PARTITION BY merchant_id)::BIGINT AS sibling_count,
       coalesce(merchants.state != loc_region, false) AS state_conflict
FROM (SELECT merchant_id, loc_city, loc_region, count(*) AS votes FROM siblings GROUP BY ALL) JOIN merchants ON id = merchant_id
QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY votes DESC, loc_city, loc_region) = 1
