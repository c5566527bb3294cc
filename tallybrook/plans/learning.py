"""Two count-based classifiers for statement descriptors, trained by aggregation and applied with joins.

Weights are integers, so their sums, and therefore the predictions, do not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    expr,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    trim,
)

from tallybrook.functions.text import Text
from tallybrook.operators.joins import lookup
from tallybrook.operators.keyed import last_per_key
from tallybrook.session import materialize, parallelism, stage

WEIGHT_SCALE = 1_000_000
# Approximate number of distinct feature sets scored per task.
CASES_PER_TASK = 50_000

# Pseudo-count added to each feature's counts, distributed according to the label priors.
SMOOTHING = 2.0

# Banks truncate names and append cities without a separator, so each word's prefix is also a feature.
STEM_LENGTH = 6
# Minimum share of a feature's rows that a merchant needs to get its vote, so at most five merchants qualify.
MIN_VOTE_SHARE = 0.2


def _normalize_letters(text: Text) -> Column:
    return trim(regexp_replace(lower(text), r"\P{L}+", " "))


def _words_and_stems(text_col: str) -> str:
    words = rf"regexp_extract_all({text_col}, r'\S{{3,}}', 0)"
    stems = rf"regexp_extract_all({text_col}, r'(\S{{{STEM_LENGTH}}})\S+', 1)"
    return f"array_union({words}, {stems})"


def _with_category_features(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Extract `features`: words, stems, and one token per row for its channel and the amount's sign and magnitude."""
    amount_feature = "concat_ws(' ', '#', payment_channel, string(sign(amount)), string(floor(log2(abs(amount)))))"
    return df.withColumn(
        "letters", _normalize_letters(concat_ws(" ", "name", "merchant_name"))
    ).selectExpr(
        *passthrough_cols,
        f"concat({_words_and_stems('letters')}, array({amount_feature})) AS features",
    )


def _compute_priors(training: DataFrame) -> DataFrame:
    """Return (label, prior, label_id) for each label."""
    label_counts = materialize(training.groupBy("label").count())
    (total,) = label_counts.agg(F.sum("count")).first()
    if not total:
        raise ValueError("There are no labelled transactions to learn from")
    priors = label_counts.select("label", (col("count") / total).alias("prior"))
    return stage(priors.withColumn("label_id", monotonically_increasing_id()))


def _fit_category_model(training: DataFrame, priors: DataFrame) -> DataFrame:
    """Return each feature with `label_id` and `weight` arrays for its co-occurring labels; all other weights are 0.

    The sentinel feature '' maps to the most frequent label, which no unweighted label can outscore.
    """
    pairs = _with_category_features(training, "label").selectExpr(
        "explode(features) AS feature", "label"
    )
    weights = lookup(
        pairs.groupBy("feature", "label").count(), priors, "label", "inner"
    ).selectExpr(
        "feature",
        "label_id",
        f"bigint({WEIGHT_SCALE} * log1p(count / ({SMOOTHING}D * prior))) AS weight",
    )
    fallback = (
        priors.orderBy(desc("prior"), "label")
        .limit(1)
        .selectExpr("''", "label_id", "0L")
    )
    weight_list = expr("collect_list(struct(label_id, weight)) AS seen")
    return (
        weights.union(fallback)
        .groupBy("feature")
        .agg(weight_list)
        .select("feature", "seen.label_id", "seen.weight")
    )


def predict_categories(
    training: DataFrame, df: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Fit Naive Bayes on the `label` of `training` and return each row's `predicted_category` and `confidence`.

    Only name, merchant_name, amount and payment_channel are used. This scales to any number of labels: each
    distinct feature set is scored once, and only for the labels that co-occurred with its features.
    Weights are shuffled once, as arrays keyed by `case_id`, and exploded only in the partition that sums them.
    """
    featurized = _with_category_features(df, *passthrough_cols)
    priors = _compute_priors(training)
    cases = stage(
        featurized.select("features")
        .distinct()
        .withColumn("case_id", monotonically_increasing_id())
    )
    case_features = cases.selectExpr(
        "case_id", "explode(array_append(features, '')) AS feature"
    )
    scores = (
        lookup(case_features, _fit_category_model(training, priors), "feature", "inner")
        .repartition(
            max(parallelism(df.sparkSession), cases.count() // CASES_PER_TASK),
            "case_id",
        )
        .selectExpr("case_id", "inline(arrays_zip(label_id, weight))")
        .groupBy("case_id", "label_id")
        .agg(F.sum("weight").alias("weight"))
        .transform(lookup, priors, "label_id", "inner")
        .withColumn("score", expr(f"weight / {WEIGHT_SCALE} + ln(prior)"))
        .groupBy("case_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(-score AS loss, label, prior))) AS labels"
            )
        )
    )
    # Softmax denominator: every label contributes its prior, and scored labels add their excess over it.
    normalizer = "aggregate(labels, exp(labels[0].loss), (odds, one) -> odds + exp(labels[0].loss - one.loss)"
    normalizer += " - one.prior * exp(labels[0].loss))"
    best = scores.selectExpr(
        "case_id",
        "labels[0].label AS predicted_category",
        f"least(1 / {normalizer}, 1) AS confidence",
    )
    return lookup(featurized, cases.join(best, "case_id"), "features").select(
        *passthrough_cols, "predicted_category", "confidence"
    )


def _name_features(names: DataFrame) -> DataFrame:
    """Explode each name into features: its words, stems and the full name. Names without letters are dropped."""
    normalized = names.withColumn("letters", _normalize_letters("name")).filter(
        "letters != ''"
    )
    return normalized.selectExpr(
        *names.columns,
        f"explode(concat({_words_and_stems('letters')}, array('=' || letters))) AS feature",
    )


def predict_merchants(training: DataFrame, names: DataFrame) -> DataFrame:
    """Return (name, predicted_merchant_id, confidence) for each of the distinct `names` with a voting feature.

    `training` holds (name, merchant_id). Common words are spread over many merchants and get no vote, so
    each name joins to only a few candidate merchants regardless of the directory's size.
    """
    training_features = _name_features(training.groupBy("name", "merchant_id").count())
    counts = materialize(
        training_features.groupBy("feature", "merchant_id").agg(
            F.sum("count").alias("count")
        )
    )
    totals = counts.groupBy("feature").agg(F.sum("count").alias("total"))
    votes = (
        lookup(counts, totals, "feature", "inner")
        .selectExpr("feature", "merchant_id", "count / (total + 0.5D) AS share")
        .filter(col("share") >= MIN_VOTE_SHARE)
    )
    scores = (
        lookup(_name_features(names), votes, "feature", "inner")
        .groupBy("name", "merchant_id")
        .agg(
            expr(f"sum(bigint({WEIGHT_SCALE} * share * share)) AS score"),
            F.max("share").alias("confidence"),
        )
    )
    best_matches = last_per_key(scores, "name", expr("struct(score, -merchant_id)"))
    return best_matches.selectExpr(
        "name", "merchant_id AS predicted_merchant_id", "confidence"
    )
