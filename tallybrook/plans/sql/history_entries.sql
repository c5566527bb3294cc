SELECT * FROM {{flatten_bank_records}} WHERE list_name = 'transactions'
