SELECT venue_key, signal_date, line_id, name, source, strength, visit_count, count(*) OVER same_day - 1 AS dropped_count
FROM {{valid_signals}}
WINDOW same_day AS (PARTITION BY venue_key, signal_date)
QUALIFY line_id = min(line_id) OVER same_day
