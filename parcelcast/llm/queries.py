"""Audit queries that run each operator on a data directory with its production settings.

The directory contains ``documents``, ``labels`` and ``embeddings`` as ``<name>.parquet``. Results
contain counts and checksums instead of texts and token ids, so runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.llm.documents import text_or_empty
from parcelcast.llm.embeddings import embedding_classes
from parcelcast.llm.jaccard import near_duplicate_classes
from parcelcast.llm.mixing import plan_mix
from parcelcast.llm.packing import pack_documents
from parcelcast.llm.personal_data import SEED_PATTERNS, find_personal_data
from parcelcast.llm.quality import assess_quality, fit_line_labeller
from parcelcast.llm.sharding import assign_shards
from parcelcast.llm.substrings import remove_repeated_substrings
from parcelcast.llm.token_files import read_token_files, write_token_files
from parcelcast.llm.toxicity import fit_toxicity, score_toxicity
from parcelcast.storage import create_session_folder

MIX_CONFIG = {"weights": (5, 2, 1), "total_share": 1.5, "max_copies": 2}
PACKING_CONFIG = {"tokenizer_file": "word_bpe_49k.json", "end_id": 0, "capacity": 2048}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the 20% of document ids whose toxicity labels are held out for testing."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 200-byte substrings that repeat in the corpus."""
    deduplicated = remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=200
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity(documents, training_labels(spark, data_dir))
    return score_toxicity(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as encoded token ids, read it back and return one index row per document."""
    path = (create_session_folder(spark, "token-files") / "corpus").path
    write_token_files(
        read_table(spark, data_dir, "documents"), path, "byte_bpe_50k.json", end_id=2
    )
    decoded = read_token_files(spark, path)
    return decoded.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of eight shards of roughly equal byte size.

    Adding shards requires recomputing all shard boundaries, so ``grown_shard`` is always null.
    """
    documents = read_table(spark, data_dir, "documents")
    return assign_shards(
        documents.withColumn("text_crc32", F.crc32(text_or_empty())), 8
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to the production mix, including repeats."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), **MIX_CONFIG)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    documents = read_table(spark, data_dir, "documents")
    labeller = fit_line_labeller(documents, training_labels(spark, data_dir))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assessed = assess_quality(documents, labeller)
    return assessed.select(
        "doc_id", *count_cols, "base_failed", "kept", "content_share"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_documents(
        read_table(spark, data_dir, "documents"), **PACKING_CONFIG
    ).drop("ids")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a checksum of its seed pattern matches."""

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(parts, ",")

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SEED_PATTERNS
        ),
        F.sha2(format_spans(filter_spans_by_kind(*SEED_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and duplicate cluster at cosine similarity >= 0.95."""
    return embedding_classes(read_table(spark, data_dir, "embeddings"), threshold=0.95)


def shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at Jaccard similarity >= 0.85 on four-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    clusters = near_duplicate_classes(documents, shingle_words=4, threshold=0.85)
    return clusters.select("doc_id", "n_shingles", "component_id")
