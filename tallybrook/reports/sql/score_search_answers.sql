WITH newest AS (
    SELECT {{name_key query_text}} AS query_key, answer_id, hits[:5] AS hits FROM search_answers
    QUALIFY row_number() OVER (PARTITION BY query_key ORDER BY answer_id DESC) = 1
), judged AS (
    SELECT *, NOT regexp_matches(lower(coalesce(hit.title, '')), 'wikipedia|yelp|tripadvisor')
        AND contains({{name_key hit.title}}, query_key) AS confirms
    FROM (SELECT query_key, answer_id, unnest(hits) AS hit, generate_subscripts(hits, 1) AS hit_rank FROM newest)
)
SELECT query_key, answer_id, hit_rank::INT AS hit_rank, if(confirms, 'searxng', 'searxng_guess') AS source,
       if(confirms, 0.8, 0.6)::DOUBLE AS confidence, hit.url AS url, left(coalesce(hit.content, ''), 200) AS snippet
FROM judged
QUALIFY row_number() OVER (PARTITION BY query_key ORDER BY confirms DESC, hit_rank) = 1
