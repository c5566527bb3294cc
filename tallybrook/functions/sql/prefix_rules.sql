SELECT coalesce(list([
    '(?i)^' || array_to_string(list_transform(string_split(term, ' '), lambda word: regexp_escape(word)), '[\t-\r\x{85}\pZ]+'),
    replace(coalesce(maps_to, ''), '\', '\\'),
    upper(split_part(term, ' ', 1))
] ORDER BY rule_id), []) AS rules
FROM rule_entries WHERE rule_set = <argument>
