"""A weakly supervised quality classifier that needs no manual labels.

Heuristic labelling functions vote on every document. A label model estimates their accuracies from corpus-wide votes,
and its probabilistic labels train a linear scorer on hashed features, which generalizes to texts that no rule covers.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, xxhash64

from tallybrook.llm.corpus import select_id_and_text
from tallybrook.llm.label_model import LabelModel, fit_label_model
from tallybrook.llm.linear_model import LinearModel, fit_on_sample
from tallybrook.llm.quality_signals import SIGNALS_SCHEMA, text_features, text_signals
from tallybrook.llm.sampling import take_lowest_keys
from tallybrook.llm.tasks import map_column
from tallybrook.session import materialize

# Distinct vote combinations are collected to the driver, and there can be up to 3 ** MAX_LABELLERS of them.
MAX_LABELLERS = 12


class Labeller(NamedTuple):
    """A labelling function: two SQL predicates over the `quality_signals` columns. It abstains if neither holds."""

    bad: str
    good: str


DEFAULT_LABELLERS = {
    "length": Labeller("n_words < 10", "n_words >= 50"),
    "symbols": Labeller("with_symbols > 0.1", "with_symbols < 0.01 AND n_words > 0"),
    "plain_words": Labeller(
        "with_letters - with_symbols - exclaimed < 0.6",
        "with_letters - with_symbols > 0.9",
    ),
    "shouting": Labeller(
        "n_words >= 10 AND in_capitals > 0.5", "in_capitals < 0.1 AND n_words > 0"
    ),
    "sentences": Labeller(
        "n_words >= 50 AND ending_sentences NOT BETWEEN 0.005 AND 0.5",
        "ending_sentences BETWEEN 0.02 AND 0.3",
    ),
    "commonest_word": Labeller(
        "n_words >= 20 AND commonest_word > 0.25",
        "commonest_word BETWEEN 0.001 AND 0.12",
    ),
    "vocabulary": Labeller(
        "n_words >= 20 AND n_distinct_words < 3 * sqrt(n_words)",
        "n_distinct_words > n_words / 2",
    ),
    "repeated_phrases": Labeller(
        "in_repeated_phrases > 0.6", "in_repeated_phrases < 0.2 AND n_words > 0"
    ),
    "prose": Labeller(
        "n_words = 0 OR greatest(with_symbols, exclaimed, in_repeated_phrases / 2) > 0.3",
        "greatest(with_symbols, exclaimed, in_repeated_phrases / 2) < 0.1",
    ),
}


class QualityModel(NamedTuple):
    labels: LabelModel
    scorer: LinearModel


def _with_votes(df: DataFrame, labellers: Mapping[str, Labeller]) -> DataFrame:
    """Replace the `text` column with a `votes` array holding one vote per labeller."""
    votes = (
        expr(f"CASE WHEN {bad} THEN -1 WHEN {good} THEN 1 ELSE 0 END")
        for bad, good in labellers.values()
    )
    signals = map_column(df, "text", text_signals, SIGNALS_SCHEMA)
    return signals.select(*df.drop("text").columns, array(*votes).alias("votes"))


def _sample_training_documents(texts: DataFrame, size: int) -> DataFrame:
    """Sample the documents with the `size` lowest id hashes. The cutoff uses only ids, so no text is shuffled."""
    keyed = texts.filter("doc_id IS NOT NULL").select(
        xxhash64("doc_id").alias("key"), "text"
    )
    count, cutoff_key = (
        take_lowest_keys(keyed.select("key"), size + 1)
        .agg(F.count("*"), F.max("key"))
        .first()
    )
    return keyed.filter(col("key") < cutoff_key) if count > size else keyed


def fit_quality_model(
    documents: DataFrame,
    labellers: Mapping[str, Labeller] = DEFAULT_LABELLERS,
    max_training_rows: int = 5000,
    dimension: int = 1 << 14,
    penalty: float = 0.1,
) -> QualityModel:
    """Fit the label model to the votes on all documents, and the scorer to at most `max_training_rows` of them.

    The scorer is fitted on the driver, which collects at most about `dimension` values per training document.
    Rows with a null id contribute votes but do not train the scorer. Empty input yields a scorer that predicts 0.5.
    """
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"Give 1 to {MAX_LABELLERS} labellers.")

    def to_vote_matrix(votes: pa.Array) -> np.ndarray:
        return np.array(votes.to_pylist()).reshape(-1, len(labellers))

    texts = select_id_and_text(documents)
    vote_counts = (
        _with_votes(texts.select("text"), labellers)
        .groupBy("votes")
        .count()
        .orderBy("votes")
        .toArrow()
    )
    label_model = fit_label_model(
        to_vote_matrix(vote_counts["votes"]), vote_counts["count"].to_numpy()
    )
    labelled = _with_votes(
        _sample_training_documents(texts, max_training_rows).withColumn(
            "input", col("text")
        ),
        labellers,
    )
    # Materialize the sample so each task runs one Python worker at a time, for either the votes or the features.
    sample = materialize(labelled).withColumnRenamed("votes", "target")
    scorer = fit_on_sample(
        sample,
        text_features,
        dimension,
        penalty,
        lambda votes: label_model.posteriors(to_vote_matrix(votes)),
    )
    return QualityModel(label_model, scorer)


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `quality_score` (the probability of good quality) and `kept` for each row, without a shuffle.

    Texts are not truncated. A null or blank text scores 0. Duplicate rows and null ids are scored normally,
    other columns are ignored, and empty input produces empty output.
    """
    texts = select_id_and_text(documents).withColumn(
        "has_words", col("text").rlike(r"\S")
    )
    scored = map_column(
        texts,
        "text",
        lambda column: [model.scorer.probabilities(text_features, column)],
        "p double",
    )
    return scored.selectExpr(
        "doc_id",
        "if(has_words, p, 0) AS quality_score",
        f"quality_score >= {threshold} AS kept",
    )
