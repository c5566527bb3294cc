WITH texts AS (
    SELECT transaction_id, {{raw_name}} AS raw_name FROM ledger
), shortened AS (
    SELECT texts.*, {{stripped raw_name}} AS stripped FROM texts, {{prefix_rules 'strip_prefix'}}
)
SELECT shortened.*, {{expanded raw_name}} AS expanded FROM shortened, {{prefix_rules 'expand_prefix'}}
