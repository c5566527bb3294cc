WITH receipts AS (
    SELECT message_id, item_id, split_part(body, ' Receipt #', 1) AS store_name,
           nullif(regexp_extract(body, ' Receipt #(\d*)', 1), '') AS receipt_number, {{receipt_date}} AS receipt_date,
           try_cast(regexp_extract(body, ' TOTAL \$(\d+\.\d\d)?', 1) AS DECIMAL(18, 2)) AS total
    FROM {{extract_receipt_messages}} WHERE contains(body, ' Receipt #')
), paid AS (
    SELECT message_id, transaction_id, date = receipt_date AND amount = total AS is_exact
    FROM receipts JOIN accounts USING (item_id) JOIN ledger USING (account_id)
    WHERE abs(amount - total) < 0.02 AND abs(date - receipt_date) <= 3 AND (
        merchant_name IS NOT NULL AND {{name_key store_name}} = {{name_key merchant_name}}
        OR {{name_key store_name}} IN (
            SELECT normalized_name FROM transaction_merchants link JOIN merchants ON merchants.id = merchant_id
            WHERE link.transaction_id = ledger.transaction_id
        )
    )
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY abs(date - receipt_date), abs(amount - total), transaction_id) = 1
)
SELECT message_id, store_name, receipt_number, receipt_date, total, transaction_id,
       CASE WHEN is_exact THEN 'exact' WHEN NOT is_exact THEN 'near' END AS match_method,
       CASE WHEN is_exact THEN 1.0 WHEN NOT is_exact THEN 0.8 END::DOUBLE AS match_confidence
FROM receipts LEFT JOIN paid USING (message_id)
