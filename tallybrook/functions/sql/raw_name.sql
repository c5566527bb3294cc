coalesce(nullif(name, ''), nullif(merchant_name, ''), '')
