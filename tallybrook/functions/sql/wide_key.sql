trim(regexp_replace(regexp_replace(lower(<argument>), '[^\pL\pN ]', '', 'g'), ' +', ' ', 'g'))
