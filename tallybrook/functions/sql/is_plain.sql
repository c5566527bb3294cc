regexp_full_match(<argument>, '[A-Za-z\t-\r\x{85}\pZ.''-]+')
