"""Tests for the category model's shuffle size. All names are synthetic."""

from __future__ import annotations

import random
import string

from tallybrook.plans.learning import predict_categories
from tests.shuffles import shuffled_bytes
from tests.support import make_df, values


def test_features_are_not_shuffled_once_per_label(spark, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.autoBroadcastJoinThreshold": "20k",
        }
    )
    rng = random.Random(1)
    labels = [f"kind {i % 20}" for i in range(4000)]
    names = [
        f"corner market {''.join(rng.choices(string.ascii_lowercase, k=60))}"
        for _ in labels
    ]
    df = make_df(spark, name=names, label=labels).selectExpr(
        "*",
        "string(NULL) AS merchant_name",
        "10 AS amount",
        "'online' AS payment_channel",
    )
    with shuffled_bytes(spark) as partition_sizes:
        predictions = values(
            predict_categories(df, df, "label"), "label", "predicted_category"
        )
    assert predictions == sorted(zip(labels, labels))
    assert 0 < sum(partition_sizes) < 1500 * len(names)
