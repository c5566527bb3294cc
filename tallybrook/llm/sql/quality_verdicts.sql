WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        string_split(body, chr(10)) AS lines,
        [line FOR line IN lines IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS worded_lines
    FROM documents
), recurring AS (
    SELECT doc_id, unnest(range(place, place + 5)) AS word
    FROM (
        SELECT doc_id, place,
            list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS phrase
        FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    )
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), lettered AS (
    SELECT *, regexp_replace(lower(line), '[^\p{L}\p{M}]', '', 'g') AS letters
    FROM (
        SELECT doc_id, source, md5(body) AS content, count(DISTINCT md5(body)) OVER (PARTITION BY source) AS on_host,
            unnest(lines) AS line
        FROM texts
    )
    WHERE regexp_matches(line, '\p{L}')
), boilerplate AS (
    FROM lettered QUALIFY count(DISTINCT content) OVER (PARTITION BY source, letters) > greatest(5, 0.01 * on_host)
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(worded_lines) - len(list_distinct(worded_lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND coalesce(chars, 0) <= 0.7 * length(body) AS kept,
    coalesce(removed, 0) AS n_removed_lines, coalesce(chars, 0)::BIGINT AS removed_chars
FROM texts
LEFT JOIN (SELECT doc_id, count(DISTINCT word) AS repeated FROM recurring GROUP BY doc_id) USING (doc_id)
LEFT JOIN (SELECT doc_id, count(*) AS removed, sum(length(line)) AS chars FROM boilerplate GROUP BY 1) USING (doc_id)
