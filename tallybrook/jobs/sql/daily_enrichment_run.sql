WITH outcomes AS {{enrich_all_places}}, venues AS (
    SELECT lower({{trim name}}) AS venue_key FROM outcomes
    WHERE status = 'enriched' AND category IN ('restaurant', 'cafe', 'bar', 'food') AND lower(name) NOT IN {{known_venue_names}}
), signals AS (
    SELECT venue_key, signal_date FROM {{valid_signals}}
    UNION ALL SELECT venue_key, DATE '2026-10-21' FROM venues WHERE venue_key != ''
)
SELECT 'merchants_enriched' AS metric, coalesce(category, 'unknown') AS category, count(*) AS total
FROM outcomes WHERE status = 'enriched' GROUP BY 2
UNION ALL SELECT 'no_result', 'all', count(*) FROM outcomes WHERE status = 'no_result'
UNION ALL SELECT 'items_created', 'all', count(*) FROM venues
UNION ALL SELECT 'signals_kept', 'all', count(DISTINCT (venue_key, signal_date)) FROM signals
UNION ALL SELECT 'signals_dropped', 'all', count(*) - count(DISTINCT (venue_key, signal_date)) FROM signals
