CASE WHEN json_type(<argument>) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(<argument>) END
