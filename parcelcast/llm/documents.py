"""Shared operator helpers for document identity, word tokenization and labels."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ids may be null or duplicated, so results are joined to documents on the id and a text hash.
IDENTITY_COLUMNS = ("doc_id", "text_hash")
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def identity_exprs() -> dict[str, Column]:
    """Return the expressions that compute ``IDENTITY_COLUMNS``."""
    return {
        "doc_id": F.col("doc_id").cast("long"),
        "text_hash": F.xxhash64(text_or_empty()),
    }


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def select_identity_and_text(documents: DataFrame) -> DataFrame:
    """Select ``IDENTITY_COLUMNS`` and a non-null ``text`` column."""
    keys = (expr.alias(name) for name, expr in identity_exprs().items())
    return documents.select(*keys, text_or_empty().alias("text"))


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that does not collide with any input column."""
    return f"{prefix}_{uuid.uuid4().hex}"


def join_results(
    documents: DataFrame,
    results: DataFrame,
    join_keys: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Left join ``results`` onto ``documents``, with nulls for unmatched documents.

    ``join_keys`` maps the unique key columns of ``results`` to expressions over ``documents``.
    """
    join_keys = join_keys or identity_exprs()
    left_names, right_names = (
        {key: temp_column_name(key) for key in join_keys} for _ in range(2)
    )
    result_cols = [name for name in results.columns if name not in join_keys]
    # Compute the keys before the join so the text is not shuffled unless it is selected downstream.
    keyed = documents.withColumns(
        {left_names[key]: expr for key, expr in join_keys.items()}
    ).drop(*result_cols)
    conditions = [
        F.col(left_names[key]).eqNullSafe(F.col(right_names[key])) for key in join_keys
    ]
    joined = keyed.join(results.withColumnsRenamed(right_names), conditions, "left")
    return joined.drop(*left_names.values(), *right_names.values())


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return distinct texts with a boolean ``label`` for at most ``max_examples`` labelled ids.

    Samples the ids with the lowest hashes; the sample is bounded, so it can be broadcast. Labels
    with a null id or value are dropped, and conflicting labels for a text resolve to true.
    """
    sampled_labels = (
        labels.select("doc_id", (F.col(label_col).cast("int") != 0).alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = select_identity_and_text(documents).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return examples.groupBy("text").agg(F.max("label").alias("label"))
