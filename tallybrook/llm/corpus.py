"""Helpers for reading corpus tables and converting documents to the schemas that operators expect.

A corpus is a DataFrame with an integer `doc_id` and a `text`; it may have any other columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, length, struct, when


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return documents.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def wrap_documents(documents: DataFrame) -> DataFrame:
    """Nest each row in a `document` struct to avoid name collisions with an operator's own columns."""
    typed_df = documents.withColumns(
        {"doc_id": col("doc_id").cast("long"), "text": col("text").cast("string")}
    )
    return typed_df.select(struct("*").alias("document"))


def unwrap_documents(df: DataFrame, text: Column) -> DataFrame:
    """Flatten `document` and replace its text. Null text stays null; `n_chars` is recomputed if present."""
    text = when(isnotnull("document.text"), text)
    document = col("document").withField("text", text)
    if "n_chars" in df.schema["document"].dataType.names:
        document = document.withField("n_chars", length(text).cast("long"))
    return df.select(document.alias("document")).select("document.*")
