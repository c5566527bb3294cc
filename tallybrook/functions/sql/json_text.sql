CASE WHEN json_type(<argument>) = 'VARCHAR' THEN json_extract_string(<argument>) END
