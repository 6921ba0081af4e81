"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's full output. All but the last preserve the input columns.
Usage: ``python corpus_pipeline.py INPUT OUTPUT``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.llm.jaccard import drop_near_duplicates
from parcelcast.llm.mixing import mix_sources
from parcelcast.llm.packing import pack_documents
from parcelcast.llm.personal_data import mask_personal_data
from parcelcast.llm.queries import (
    MIX_CONFIG,
    PACKING_CONFIG,
    read_table,
    training_labels,
)
from parcelcast.llm.storing import stored
from parcelcast.llm.toxicity import drop_toxic, fit_toxicity
from parcelcast.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fit on the ``sf_dir`` labels. Keep texts with no words."""
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping a single row with the lowest ID per near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in every row and recompute ``n_chars`` where it is present and non-null."""
    masked_df = mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    length = F.when(
        F.col("n_chars").isNotNull(), F.coalesce(F.length("text"), "n_chars")
    )
    return masked_df.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights and drop empty texts. Upsampled rows keep their ID."""
    return mix_sources(docs, **MIX_CONFIG)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, duplicates included. Return chunks with token IDs and sequence positions."""
    return pack_documents(docs, **PACKING_CONFIG)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", mask_identifiers),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline on a directory of tables and write the packed chunks as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "input", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder to write; it must not exist")
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
