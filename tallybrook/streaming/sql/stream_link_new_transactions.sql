SELECT verdict.*, id AS merchant_id
FROM (
    SELECT *, if(resolved_name != '', {{name_key resolved_name}}, NULL) AS merchant_key
    FROM {{verdicts {{latest_changes}} WHERE list_name != 'removed'}}
) verdict LEFT JOIN merchants ON normalized_name = merchant_key
