{{iso_date json_extract_string(<argument>)}}
