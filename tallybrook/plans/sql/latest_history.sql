SELECT * FROM {{accepted_history}}
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY page_id DESC, position DESC) = 1
