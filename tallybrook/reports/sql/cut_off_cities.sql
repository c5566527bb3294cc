SELECT loc_city AS city, count(*) AS transaction_count,
       (SELECT count(*) FROM merchants WHERE merchants.city = loc_city) AS merchant_count
FROM ledger WHERE loc_city != ''
GROUP BY loc_city HAVING count(nullif(loc_region, '')) = 0
