"""Parse statement descriptors using user-defined rules. Inputs require `name` and `merchant_name` columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    get,
    left,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substr,
    upper,
    when,
)

from tallybrook.functions.text import (
    SPACE,
    extract_or_null,
    is_redacted,
    empty_to_null,
    raw_name,
    normalize_whitespace,
    title_case,
    trim,
    unmasked_base,
)
from tallybrook.operators.bloom import build_bloom_filter
from tallybrook.operators.joins import lookup
from tallybrook.plans.prefixes import with_expanded_prefixes
from tallybrook.session import materialize
from tallybrook.sources.rules import dictionary, translate

DEFAULT_CATEGORY = "other"
# Placeholder that some feeds send for a missing merchant_name.
MISSING_NAME_PLACEHOLDER = "None"

# Confidence score for each name resolution or parsing method; unlisted methods score 0.
VERDICT_CONFIDENCE = {
    "mapping": 1.0,
    "already_clean": 0.95,
    "parsed": 0.7,
    "redacted_base": 0.4,
}
PARSE_CONFIDENCE = {
    "already_clean": 0.9,
    "prefix_stripped": 0.7,
    "regex_cleaned": 0.5,
    "redacted_base": 0.3,
}
MIN_PARSE_CONFIDENCE = 0.5

# Noise that payment terminals add to a name, in removal order: phone number, state, zip code, asterisks.
STORE_NUMBER_PATTERN = rf"\A(\d{{2,5}}){SPACE}"
TERMINAL_NOISE_PATTERNS = (
    r"[\d()-]{7,}",
    rf"{SPACE}[A-Z]{{2}}\z",
    rf"{SPACE}\d{{5}}\z",
    r"\*",
)
PREFIX_DELIMITERS = f"{SPACE}*-"
PROCESSOR_CODE_PATTERN = r"\A[A-Z]{2,4}[*-]"
LONG_FIRST_MASK_PATTERN = r"\A[^*]*\*{6}"

# Locale terms at least this long match as substrings, without requiring word boundaries.
MIN_UNDELIMITED_TERM_LENGTH = 5


def _confidence_by_method(confidences: dict[str, float]) -> Column:
    when_clauses = " ".join(
        f"WHEN '{method}' THEN {confidence}D"
        for method, confidence in confidences.items()
    )
    return expr(f"CASE method {when_clauses} ELSE 0D END")


def source_category() -> Column:
    """Return the bank's category in lowercase, or DEFAULT_CATEGORY if it is missing."""
    return coalesce(
        lower(empty_to_null("personal_finance_category")), lit(DEFAULT_CATEGORY)
    )


def with_mapped_category(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `mapped_category`: the bank's category mapped to the directory's taxonomy."""
    mapped = translate(
        df, rules, "category", "personal_finance_category", "mapped_category"
    )
    return mapped.fillna({"mapped_category": DEFAULT_CATEGORY})


def with_resolved_name(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Resolve the business name using only rules. Adds `raw_name`, `method`, `resolved_name` and `confidence`.

    Precedence: a curated mapping, then the bank's merchant name if it looks clean, then the descriptor
    with its prefixes expanded. For a masked descriptor, only the text before the mask is used.
    """
    mappings = dictionary(rules, "name_mapping").filter("NOT startswith(term, '_')")
    mappings = mappings.selectExpr("term AS raw_name", "struct(maps_to) AS _mapping")
    bank_name = trim("merchant_name")
    base_name = unmasked_base("raw_name")
    is_clean = (
        (F.length("merchant_name") > 2)
        & ~is_redacted(bank_name)
        & ~bank_name.rlike(PROCESSOR_CODE_PATTERN)
    )
    is_unresolved = expr("_mapping IS NULL AND _clean_name IS NULL")
    cases = {
        "raw_name = ''": ("empty", "NULL"),
        "_mapping IS NOT NULL": ("mapping", "_mapping.maps_to"),
        "_clean_name IS NOT NULL": ("already_clean", "_clean_name"),
        "length(_expanded) < 2": ("unresolvable", "NULL"),
        "_expanded_base != ''": ("redacted_base", "_expanded_base"),
        "_masked": ("redacted", "NULL"),
        "length(_expanded) > 2": ("parsed", "_expanded"),
        "true": ("unresolvable", "NULL"),
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN struct('{method}' AS method, string({name}) AS resolved_name)"
        for condition, (method, name) in cases.items()
    )
    annotated = (
        lookup(df.withColumn("raw_name", raw_name()), mappings, "raw_name")
        .withColumn("_clean_name", when(is_clean, bank_name))
        .withColumn("_masked", is_unresolved & is_redacted("raw_name"))
    )
    # Prefix expansion is expensive, so only apply it to rows whose result can depend on it.
    columns_to_expand = {
        "_expanded": when(is_unresolved, col("raw_name")),
        "_expanded_base": when(col("_masked") & (F.length(base_name) > 2), base_name),
    }
    return (
        with_expanded_prefixes(annotated, rules, **columns_to_expand)
        .selectExpr(*df.columns, "raw_name", f"inline(array(CASE {when_clauses} END))")
        .withColumn("confidence", _confidence_by_method(VERDICT_CONFIDENCE))
    )


def _with_processor_prefix(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `prefix`, the first processor term that `rest` starts with, and strip it and its delimiter from `rest`.

    The first word is the join key between descriptors and terms, so this scales to any number of terms.
    """

    def first_word(column: str) -> Column:
        return upper(regexp_extract(column, rf"\A[^{PREFIX_DELIMITERS}]*", 0)).alias(
            "_word"
        )

    def is_prefix(entry: Column) -> Column:
        term_length = F.length(entry.term)
        is_delimited = substr("rest", term_length + 1, lit(1)).rlike(
            f"[{PREFIX_DELIMITERS}]"
        )
        return is_delimited & (upper(left("rest", term_length)) == upper(entry.term))

    entries = sort_array(collect_list(struct("rule_id", "term"))).alias("_entries")
    terms = (
        rules.filter("rule_set = 'processor'").groupBy(first_word("term")).agg(entries)
    )
    return (
        lookup(df.select("*", first_word("rest")), terms, "_word")
        .withColumn("prefix", get(F.filter("_entries", is_prefix), 0).term)
        .withColumn(
            "rest", coalesce(trim(substr("rest", F.length("prefix") + 2)), "rest")
        )
    )


def parse_descriptors(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Parse each descriptor into a processor prefix, store number and cleaned name."""

    def remove_pattern(pattern: str, text: Column | str = "rest") -> Column:
        return trim(regexp_replace(text, pattern, ""))

    cleaned_name = col("rest")
    for noise_pattern in TERMINAL_NOISE_PATTERNS:
        cleaned_name = remove_pattern(noise_pattern, cleaned_name)
    base_name = unmasked_base("raw_name")
    method = """CASE WHEN raw_name = '' THEN 'empty'
        WHEN rest IS NULL THEN if(cleaned = raw_name, 'raw', 'redacted_base')
        WHEN cleaned = '' THEN 'raw'
        WHEN prefix IS NOT NULL THEN 'prefix_stripped'
        WHEN cleaned != raw_name THEN 'regex_cleaned'
        ELSE 'already_clean' END"""
    # `rest` holds the unparsed remainder; it is null for masked descriptors, which are not parsed.
    descriptors = df.select("transaction_id", raw_name().alias("raw_name"))
    descriptors = descriptors.withColumn(
        "rest", when(~col("raw_name").rlike(LONG_FIRST_MASK_PATTERN), trim("raw_name"))
    )
    return (
        _with_processor_prefix(descriptors, rules)
        .withColumns(
            {
                "store_number": extract_or_null("rest", STORE_NUMBER_PATTERN),
                "rest": remove_pattern(STORE_NUMBER_PATTERN),
            }
        )
        .withColumn(
            "cleaned",
            coalesce(
                title_case(normalize_whitespace(cleaned_name)),
                when(F.length(base_name) > 2, base_name),
                "raw_name",
            ),
        )
        .selectExpr(
            "transaction_id",
            "raw_name",
            "cleaned",
            "prefix",
            "store_number",
            f"{method} AS method",
        )
        .withColumn("confidence", _confidence_by_method(PARSE_CONFIDENCE))
        .withColumn("ok", col("confidence") >= MIN_PARSE_CONFIDENCE)
    )


def _ascii_upper(column: str) -> Column:
    letters = "abcdefghijklmnopqrstuvwxyz"
    is_ascii = F.length(column) == octet_length(column)
    return when(is_ascii, upper(column)).otherwise(
        F.translate(column, letters, letters.upper())
    )


def _match_locale_terms(texts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return (text, hint) for the distinct `texts` containing a locale term. The longest wins, then the first rule.

    Long terms are looked up by prefix at every offset, and short terms only between word boundaries, so the cost
    does not grow with the gazetteer. A Bloom filter discards nearly all candidate substrings before the explode.
    """
    gazetteer = (
        dictionary(rules, "locale")
        .withColumn("word", _ascii_upper("term"))
        .withColumn("anchor", left("word", lit(MIN_UNDELIMITED_TERM_LENGTH)))
    )
    patterns = [
        f"(?s)(?<![A-Z])(?=(.{{{length}}})(?![A-Z]))"
        for length in range(1, MIN_UNDELIMITED_TERM_LENGTH)
    ]
    patterns.append(f"(?s)(?=(.{{{MIN_UNDELIMITED_TERM_LENGTH}}}))")
    anchors = concat(
        *(regexp_extract_all("upper", lit(pattern)) for pattern in patterns)
    )
    candidate_anchors = F.filter(
        anchors, build_bloom_filter(gazetteer.select("anchor"))
    )
    exploded = texts.withColumn("upper", _ascii_upper("text")).withColumn(
        "anchor", explode(candidate_anchors)
    )
    hint = "min_by(struct(term, maps_to AS city, detail AS state), struct(-length(term), rule_id)) AS hint"
    matches = lookup(exploded, gazetteer, "anchor", "inner").filter(
        "contains(upper, word)"
    )
    return matches.groupBy("text").agg(expr(hint))


def find_locale_mentions(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return rows that mention a town or airport code, with the best match: `found_in`, `term`, `city`, `state`.

    A match in `merchant_name` takes precedence over one in `name`. Each distinct text is searched once.
    """
    texts = (
        df.selectExpr("explode(array(merchant_name, name)) AS text")
        .filter("text != ''")
        .distinct()
    )
    hints = materialize(_match_locale_terms(texts, rules))
    with_hints = df
    for column in ("merchant_name", "name"):
        with_hints = lookup(with_hints, hints.toDF(column, f"{column}_hint"), column)
    return (
        with_hints.withColumn("hint", coalesce("merchant_name_hint", "name_hint"))
        .filter("hint IS NOT NULL")
        .selectExpr(
            *df.columns,
            "if(merchant_name_hint IS NULL, 'name', 'merchant_name') AS found_in",
            "hint.*",
        )
    )
