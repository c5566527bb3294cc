WITH RECURSIVE letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, letters WHERE NOT contains(filter_order, letter)
), steps AS (
    SELECT filter_order, step::INTEGER AS step, filter_order[step] AS letter,
        regexp_extract_all(left(filter_order, step - 1), '.') AS earlier
    FROM orders, range(1, 6) numbers(step)
    WHERE length(filter_order) = 5
), texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, quality = 1 AS good, toxic = 1 AS toxic, list_distinct([
        if(len(words) < 100, 'A', NULL),
        if(100 * len(list_distinct(words)) < 80 * len(words), 'B', NULL),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', NULL),
        if(regexp_matches(body, '[#$%&*|]'), 'D', NULL),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', NULL)
    ]) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), walked AS (
    SELECT *, list_has_any(failed, earlier) AS gone, list_contains(failed, letter) AS fails FROM judged, steps
), counted AS (
    SELECT part, filter_order, step, letter,
        count(*) FILTER (NOT gone AND NOT fails) AS kept,
        count(*) FILTER (NOT gone AND fails) AS removed,
        count(*) FILTER (gone AND fails) AS redundant,
        count(*) FILTER (failed = [letter]) AS unique_fails,
        count(*) FILTER (NOT gone AND fails AND good) AS good_lost,
        count(*) FILTER (NOT gone AND fails AND toxic) AS toxic_lost
    FROM walked
    GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM counted
