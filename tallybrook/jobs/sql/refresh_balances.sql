WITH snapshots AS (
    SELECT page_id, json_extract(page, '$.accounts[*]') AS listed FROM {{parsed_pages}} WHERE endpoint = 'balance'
), newest AS (
    SELECT *, {{json_text account, '$.account_id'}} AS account_id
    FROM (SELECT page_id, unnest(listed) AS account, generate_subscripts(listed, 1) AS position FROM snapshots)
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY page_id DESC, position DESC) = 1
)
SELECT account_id, item_id,
       if(page_id IS NULL, current_balance, {{json_number account, '$.balances.current'}}::DECIMAL(18, 2)) AS current_balance,
       if(page_id IS NULL, available_balance, {{json_number account, '$.balances.available'}}::DECIMAL(18, 2))
           AS available_balance,
       page_id AS source_page_id
FROM accounts LEFT JOIN newest USING (account_id)
