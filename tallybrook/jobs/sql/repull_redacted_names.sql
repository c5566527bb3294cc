WITH pulled AS {{history_entries}}, usable AS (
    SELECT * FROM pulled WHERE name NOT IN ('', repeat('*', 14), repeat('*', 15))
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY page_id DESC, position DESC) = 1
)
SELECT *, contains(name, '*') AND merchant_name IS NULL AS needs_repull
FROM (
    SELECT transaction_id, ledger.name AS old_name, coalesce(usable.name, ledger.name) AS name, usable.merchant_name,
           CASE WHEN usable.name IS NOT NULL THEN 'updated'
               WHEN transaction_id IN (SELECT transaction_id FROM pulled) THEN 'still_redacted'
               ELSE 'not_pulled' END AS status
    FROM ledger LEFT JOIN usable USING (transaction_id)
    WHERE contains(ledger.name, '*') AND ledger.merchant_name IS NULL
)
