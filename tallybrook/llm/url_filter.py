"""Allow or block URLs by the longest matching rule, falling back to logistic regression on character n-grams."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    translate,
    when,
    xxhash64,
)

from tallybrook.llm.arrays import mix64, lengths_to_offsets
from tallybrook.llm.linear_model import (
    SparseFeatures,
    LinearModel,
    fit_on_sample,
    build_hashed_features,
)
from tallybrook.llm.sampling import take_lowest_keys
from tallybrook.llm.tasks import map_column
from tallybrook.llm.words import shingles
from tallybrook.operators.joins import lookup

NGRAM_LENGTHS = (3, 4, 5)


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def parse_host_and_path(url: Column) -> Column:
    """Parse the text after the first '://' into a struct of `host` (A-Z lowercased) and `path` (up to ? or #).

    Both fields are empty if the URL is null or does not contain '://'.
    """
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return struct(_lower_ascii(host).alias("host"), path.alias("path"))


def _ngram_features(addresses: pa.StructArray, dimension: int) -> SparseFeatures:
    feature_groups = []
    for field in ("host", "path"):
        texts = [f".{text.lower()}." for text in addresses.field(field).to_pylist()]
        char_hashes = mix64(np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"))
        offsets = lengths_to_offsets([len(text) for text in texts])
        feature_groups += [
            shingles(char_hashes, offsets, length) for length in NGRAM_LENGTHS
        ]
    return build_hashed_features(feature_groups, dimension)


def fit_url_model(
    labelled: DataFrame,
    max_rows: int = 50_000,
    dimension: int = 1 << 16,
    penalty: float = 0.1,
) -> LinearModel:
    """Fit a model of the probability that a URL should be blocked, from the columns `url` and `blocked` (boolean).

    Trains on at most `max_rows` rows, sampled by hash. Rows with a null label are dropped. With no labelled rows
    every probability is 0.5, so `classify_urls` allows all URLs that no rule blocks.
    """
    examples = labelled.filter("blocked IS NOT NULL").select(
        xxhash64("url", "blocked").alias("key"),
        parse_host_and_path(col("url")).alias("input"),
        col("blocked").cast("double").alias("target"),
    )
    return fit_on_sample(
        take_lowest_keys(examples, max_rows), _ngram_features, dimension, penalty
    )


def _with_best_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest matching rule as `best`.

    Runs one join per distinct label count among the rule hosts. Spark broadcasts the rules if they are small.
    """
    rules = rules.filter("host IS NOT NULL AND verdict IN ('allow', 'block')").select(
        _lower_ascii(col("host")).alias("suffix"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    rule = expr(
        "struct(length(suffix || path) AS length, verdict, suffix || path AS name, path)"
    )
    rules_by_host = rules.groupBy("suffix").agg(collect_set(rule).alias("rules"))
    depth = size(split("suffix", r"\."))
    urls = urls.withColumn(
        "best",
        lit(None).cast(
            "struct<length: int, verdict: string, name: string, path: string>"
        ),
    )
    for (num_labels,) in sorted(rules.select(depth).distinct().collect()):
        urls = urls.withColumn(
            "suffix", substring_index("address.host", ".", -num_labels)
        )
        urls = lookup(urls, rules_by_host.filter(depth == num_labels), "suffix")
        matching_rules = "filter(rules, rule -> startswith(address.path, rule.path))"
        urls = urls.withColumn(
            "best", expr(f"greatest(best, array_max({matching_rules}))")
        ).drop("suffix", "rules")
    return urls


def classify_urls(
    pages: DataFrame, rules: DataFrame, model: LinearModel, threshold: float = 0.5
) -> DataFrame:
    """Classify each row of `pages` (page_id, url) as allowed or blocked.

    Returns `page_id`, `host`, `path`, `rule`, `verdict` and `block_probability`.

    A rule (host, path, verdict 'allow' or 'block') matches its host and all subdomains if its path is a prefix of
    the URL's path. The longest matching rule applies, with ties going to 'block'. If no rule matches, a URL is
    blocked when the model's probability is above `threshold`.

    Null and unparsable URLs get an empty host and path, and long URLs are not truncated. Duplicate rows and null ids
    are classified like any other, extra columns are ignored, and empty input gives empty output. Rules with a null
    host or an unknown verdict are ignored; a null rule path matches every path.
    """
    urls = _with_best_rule(
        pages.select("page_id", parse_host_and_path(col("url")).alias("address")), rules
    )
    scored = map_column(
        urls.selectExpr(
            "page_id", "address.*", "best.name AS rule", "best.verdict", "address"
        ),
        "address",
        lambda addresses: [model.probabilities(_ngram_features, addresses)],
        "block_probability double",
    )
    predicted = when(col("block_probability") > threshold, "block").otherwise("allow")
    return scored.withColumn("verdict", coalesce("verdict", predicted))
