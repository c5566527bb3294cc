<argument> = ''
OR regexp_full_match({{trim <argument>}}, '\*+')
OR 10 * length(regexp_replace(<argument>, '[^*]', '', 'g')) > 3 * length(<argument>)
