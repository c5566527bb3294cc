SELECT *, count(*) OVER (PARTITION BY transaction_id) AS change_count
FROM {{judged_changes}} WHERE accepted
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY page_id DESC, list_name DESC, position DESC) = 1
