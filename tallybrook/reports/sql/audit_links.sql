SELECT id AS link_id, problem, transaction_id, merchant_id
FROM (
    SELECT *, unnest([
        if(transaction_id NOT IN (SELECT transaction_id FROM ledger), 'missing_transaction', NULL),
        if(merchant_id NOT IN (SELECT id FROM merchants), 'missing_merchant', NULL),
        if(confidence BETWEEN 0 AND 1, NULL, 'bad_confidence'),
        if(is_primary = 1 AND primaries > 1, 'several_primary', NULL),
        if(primaries = 0, 'no_primary', NULL)]) AS problem
    FROM (SELECT *, count(*) FILTER (is_primary = 1) OVER (PARTITION BY transaction_id) AS primaries FROM transaction_merchants)
) WHERE problem IS NOT NULL
