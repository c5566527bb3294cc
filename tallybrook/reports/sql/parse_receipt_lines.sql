WITH sections AS (
    SELECT message_id,
           regexp_extract_all(regexp_extract(body, '(?s)Terminal: \d+(.*?)SUBTOTAL', 1), '[^\t-\r\x{85}\pZ]+') AS words
    FROM {{extract_receipt_messages}}
), prices AS (
    SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY place)::INT AS line_no,
           regexp_full_match(array_to_string(words[place + 2:place + 4], ' '), '\d+(\.\d+)? @ \$\d+(\.\d+)?') AS counted,
           regexp_full_match(array_to_string(words[place + 2:place + 5], ' '), '\d+(\.\d+)? lb @ \$\d+(\.\d+)?/lb') AS weighed
    FROM (SELECT *, generate_subscripts(words, 1) AS place FROM sections)
    WHERE regexp_full_match(words[place], '\$\d+\.\d\d') AND words[place + 1] IN ('T', 'E')
), stretches AS (
    SELECT *, words[lag(place + CASE WHEN counted THEN 5 WHEN weighed THEN 6 ELSE 2 END, 1, 1) OVER receipt:place - 1] AS stretch
    FROM prices WINDOW receipt AS (PARTITION BY message_id ORDER BY place)
), coded AS (
    SELECT *, list_max(list_filter(range(1, len(stretch)), lambda i: regexp_full_match(stretch[i], '\d\d+'))) AS code
    FROM stretches
), headed AS (
    SELECT *, (
        SELECT arg_max(term, length(term)) FROM rule_entries
        WHERE rule_set = 'department' AND ends_with(' ' || array_to_string(stretch[1:code - 1], ' '), ' ' || term)
    ) AS heading
    FROM coded
)
SELECT message_id, line_no, stretch[code] AS plu_upc, array_to_string(stretch[code + 1:], ' ') AS product_name,
       last_value(heading IGNORE NULLS) OVER (PARTITION BY message_id ORDER BY line_no) AS department,
       words[place][2:]::DECIMAL(18, 2) AS price, words[place + 1] AS tax_code,
       if(counted, words[place + 2], NULL)::DOUBLE AS quantity,
       if(counted, words[place + 4][2:], NULL)::DECIMAL(18, 2) AS unit_price,
       if(weighed, words[place + 2], NULL)::DOUBLE AS weight_lb,
       if(weighed, words[place + 5][2:-4], NULL)::DECIMAL(18, 2) AS price_per_lb
FROM headed
QUALIFY code IS NOT NULL
    AND NOT regexp_matches(array_to_string(stretch, ' '), 'BAG CREDIT|SF BAG|CRV|COUPON|GREENBACKS|Price Override')
