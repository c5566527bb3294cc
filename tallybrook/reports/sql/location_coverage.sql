SELECT payment_channel, count(*) FILTER (loc_city IS NOT NULL OR loc_region IS NOT NULL) AS with_location, count(*) AS total,
       ((2000 * with_location + total) // (2 * total) * 0.1)::DECIMAL(4, 1) AS percent
FROM ledger GROUP BY payment_channel
