trim(regexp_replace(regexp_replace(lower(coalesce(<argument>, '')), '[^a-z0-9\t-\r\x{85}\pZ]', '', 'g'), '[^a-z0-9]+', ' ', 'g'))
