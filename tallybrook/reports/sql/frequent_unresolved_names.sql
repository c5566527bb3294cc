SELECT {{name_key {{raw_name}}}} AS name_key, count(*) AS approx_count
FROM {{unlinked}} WHERE name_key != '' GROUP BY 1
QUALIFY approx_count >= 0.0015 * sum(approx_count) OVER ()
