SELECT *, {{name_key raw_name}} AS name_key, {{wide_key raw_name}} AS wide_key,
       {{is_redacted raw_name}} AS redacted, {{unmasked_base raw_name}} AS base
FROM (SELECT transaction_id, {{raw_name}} AS raw_name FROM ledger)
