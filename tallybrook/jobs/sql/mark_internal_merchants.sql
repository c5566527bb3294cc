SELECT id AS merchant_id, name, category, source AS earlier_source
FROM merchants
WHERE coalesce(source, '') NOT IN ('internal', 'google_places') AND category IN (
    'transfer', 'transfer_in', 'transfer_out', 'income', 'bank_fees', 'loan_payments', 'loan_disbursements',
    'rent_and_utilities', 'finance', 'housing')
