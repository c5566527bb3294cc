{{trim rtrim({{trim list_reduce(
    rules,
    lambda rest, rule: [if(starts_with(upper(rest[1]), rule[3]), regexp_replace(rest[1], rule[1], rule[2]), rest[1])],
    [{{trim <argument>}}]
)[1]}}, '*')}}
