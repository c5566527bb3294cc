CASE WHEN regexp_full_match(<argument>, '\d{4}-\d\d-\d\d') AND <argument> >= '0001' THEN try_cast(<argument> AS DATE) END
