"""Landed responses from external services. The library makes no network calls; it joins these on the query key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    contains,
    exists,
    get,
    greatest,
    lit,
    lower,
    nullif,
    size,
    substring,
    transform,
    try_element_at,
    when,
)

from tallybrook.functions.text import SPACE, extract_or_null, name_key, null_to_empty
from tallybrook.operators.keyed import last_per_key

# Hits whose title mentions one of these sites are third-party listings, not the business's own site.
DIRECTORY_SITES = ("wikipedia", "yelp", "tripadvisor")
MAX_SEARCH_HITS = 5
SNIPPET_LENGTH = 200
# (source, confidence) for a hit whose title matches the query, and for a fallback guess.
CONFIRMED_SOURCE_CONFIDENCE = ("searxng", 0.8)
GUESSED_SOURCE_CONFIDENCE = ("searxng_guess", 0.6)
# Matches a US street address in free text. The capture groups are the full address, city, state and ZIP code.
ADDRESS_PARTS = ("address", "city", "state", "zip")
ADDRESS_PATTERN = (
    rf"(?<![^{SPACE}])(\d++ [^,]++, ([^,]++), ([A-Z]{{2}}) (\d{{5}}(?:-\d{{4}})?))"
)


def _with_query_key(answers: DataFrame, results: Column) -> DataFrame:
    return answers.select(
        name_key("query_text").alias("query_key"), "answer_id", results.alias("results")
    )


def _get_latest_answers(
    answers: DataFrame, is_usable: Column, *output_cols: Column
) -> DataFrame:
    """Return query_key, answer_id and `output_cols` for each query's latest answer, if it satisfies `is_usable`.

    The expressions are evaluated before deduplication, so the result arrays are not shuffled.
    """
    projected = answers.select(
        "query_key", "answer_id", is_usable.alias("is_useful"), *output_cols
    )
    return (
        last_per_key(projected, "query_key", "answer_id")
        .filter("is_useful")
        .drop("is_useful")
    )


def get_latest_places(place_answers: DataFrame) -> DataFrame:
    """Return (query_key, answer_id, place) with the top place from each query's latest answer."""
    return _get_latest_answers(
        _with_query_key(place_answers, col("places")),
        size("results") > 0,
        get("results", 0).alias("place"),
    )


def _title_matches_query(hit: Column) -> Column:
    title = null_to_empty(hit["title"])
    return ~lower(title).rlike("|".join(DIRECTORY_SITES)) & contains(
        name_key(title), "query_key"
    )


def select_best_hits(search_answers: DataFrame, *only: str) -> DataFrame:
    """Select the first hit whose title matches each query, falling back to the top hit as a guess.

    Returns `query_key`, `answer_id` and the columns in `only` (default: hit_rank, source, confidence, url, snippet).
    """
    ranked = _with_query_key(
        search_answers, F.slice("hits", 1, MAX_SEARCH_HITS)
    ).withColumn(
        "confirmed_at",
        array_position(transform("results", _title_matches_query), True).cast("int"),
    )
    is_confirmed = col("confirmed_at") > 0
    rank = greatest("confirmed_at", lit(1))
    hit = try_element_at("results", rank)
    output_cols = {
        "hit_rank": rank,
        "source": when(is_confirmed, CONFIRMED_SOURCE_CONFIDENCE[0]).otherwise(
            GUESSED_SOURCE_CONFIDENCE[0]
        ),
        "confidence": when(is_confirmed, CONFIRMED_SOURCE_CONFIDENCE[1]).otherwise(
            GUESSED_SOURCE_CONFIDENCE[1]
        ),
        "url": hit["url"],
        "snippet": substring(null_to_empty(hit["content"]), 1, SNIPPET_LENGTH),
    }
    return _get_latest_answers(
        ranked,
        size("results") > 0,
        *(output_cols[name].alias(name) for name in only or output_cols),
    )


def extract_addresses(search_answers: DataFrame) -> DataFrame:
    """For each query with a title match, extract the first street address from the content of its matching hits.

    Returns `query_key`, the `ADDRESS_PARTS`, `hit_rank` and `url`. All but the key are null if no address is found.
    """

    def is_match_with_address(hit: Column) -> Column:
        return _title_matches_query(hit) & hit["content"].rlike(ADDRESS_PATTERN)

    keyed = _with_query_key(search_answers, F.slice("hits", 1, MAX_SEARCH_HITS))
    ranked = keyed.withColumn(
        "hit_rank",
        array_position(transform("results", is_match_with_address), True).cast("int"),
    )
    rank = nullif("hit_rank", lit(0))
    hit = try_element_at("results", rank)
    address_cols = (
        extract_or_null(hit["content"], ADDRESS_PATTERN, group).alias(name)
        for group, name in enumerate(ADDRESS_PARTS, 1)
    )
    output_cols = (*address_cols, rank.alias("hit_rank"), hit["url"].alias("url"))
    return _get_latest_answers(
        ranked, exists("results", _title_matches_query), *output_cols
    ).drop("answer_id")
