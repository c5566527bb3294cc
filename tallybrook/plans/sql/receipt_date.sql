{{iso_date substr(body, nullif(strpos(body, 'Date: '), 0) + 6, 10)}}
