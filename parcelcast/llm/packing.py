"""Pack documents into as few training sequences as possible, without splitting those that fit."""

from __future__ import annotations

import logging
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelcast.functions.literals import array_literal
from parcelcast.llm.arrays import to_binary_array, concat_ranges
from parcelcast.llm.configurations import Configuration, pack_histogram
from parcelcast.llm.documents import IDENTITY_COLUMNS, select_identity_and_text
from parcelcast.llm.storing import stored
from parcelcast.llm.tokens import make_encoder_provider
from parcelcast.operators.partitioning import (
    shuffle_partitions,
    repartition_for_parallelism,
)
from parcelcast.session import create_lookup_df

logger = logging.getLogger(__name__)

SALTS_PER_PARTITION = 4
PIECE_SCHEMA = "doc_id long, text_hash long, piece int, length long, ids binary"
SLOT_SCHEMA = (
    "length long, first_rank long, n_pieces long, "
    "per_sequence long, first_sequence long, first_offset long"
)


def pack_documents(
    documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and assign it a position in a sequence.

    Only documents longer than ``capacity`` tokens are split, into full-length pieces and a
    remainder. Packing is planned on the histogram of piece lengths, which has at most ``capacity``
    rows. Each piece is then assigned a slot by its rank among pieces of the same length.

    Returns one row per piece: ``doc_id``, the zero-based ``piece`` index, its ``start`` in the
    document, ``length``, ``ids`` as little-endian unsigned 32-bit integers, their checksum
    ``ids_crc32``, the zero-based ``sequence_id`` and the ``offset`` within that sequence. Every row
    is packed, including duplicates and rows with a null id. A null or empty text encodes to just
    ``end_id``. Pieces of equal length are ranked by hash. Empty input returns no rows, and all
    other columns are dropped.
    """
    if capacity < 1:
        raise ValueError("the capacity must be positive")
    spark = documents.sparkSession
    pieces = stored(
        _split_into_pieces(documents, tokenizer_file, end_id, capacity), "pieces"
    )
    length_counts = np.zeros(capacity + 1, np.int64)
    for length, n_pieces in pieces.groupBy("length").count().collect():
        length_counts[length] = n_pieces
    sequence_counts, lower_bound = pack_histogram(length_counts)
    logger.info(
        "packing into %d sequences; at least %d are needed",
        sequence_counts.total(),
        lower_bound,
    )

    slots = create_lookup_df(spark, _iter_slots(sequence_counts), SLOT_SCHEMA)
    ranked = _with_rank(pieces.withColumn("ids_crc32", F.crc32("ids")), length_counts)
    assigned = (
        ranked.join(F.broadcast(slots), "length")
        .withColumn("place", F.col("rank") - F.col("first_rank"))
        .filter((F.col("place") >= 0) & (F.col("place") < F.col("n_pieces")))
    )
    return assigned.select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        "length",
        "ids",
        "ids_crc32",
        F.expr("first_sequence + place div per_sequence").alias("sequence_id"),
        F.expr("first_offset + place % per_sequence * length").alias("offset"),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _split_into_pieces(
    documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    get_encoder = make_encoder_provider(documents.sparkSession, tokenizer_file)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, ids, offsets in get_encoder().encode_batches(batches, end_id):
            n_pieces = (np.diff(offsets) - 1) // capacity + 1
            row_indices, piece_indices = np.arange(len(batch)).repeat(
                n_pieces
            ), concat_ranges(0, n_pieces)
            piece_offsets = np.append(
                offsets[row_indices] + piece_indices * capacity, len(ids)
            )
            columns = {
                **{name: batch[name].take(row_indices) for name in IDENTITY_COLUMNS},
                "piece": piece_indices.astype(np.int32),
                "length": np.diff(piece_offsets),
                "ids": to_binary_array(ids, piece_offsets),
            }
            yield pa.record_batch(columns)

    return repartition_for_parallelism(
        select_identity_and_text(documents), "doc_id"
    ).mapInArrow(tokenize_and_split, PIECE_SCHEMA)


def _with_rank(pieces: DataFrame, length_counts: np.ndarray) -> DataFrame:
    """Add a zero-based ``rank`` within each piece length, salting frequent lengths to avoid skew.

    Uses at most one bucket per length plus ``SALTS_PER_PARTITION`` per shuffle partition.
    """
    n_buckets = SALTS_PER_PARTITION * shuffle_partitions(pieces.sparkSession)
    bucket_size = max(1, length_counts.sum() / n_buckets)
    salts_per_length = array_literal(
        max(1, math.ceil(n / bucket_size)) for n in length_counts
    )
    piece_hash = F.xxhash64(*IDENTITY_COLUMNS, "piece")
    salted = pieces.withColumn(
        "salt", F.pmod(piece_hash, salts_per_length[F.col("length")])
    )
    cumulative_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    bucket_counts = salted.groupBy("length", "salt").count()
    bucket_offsets = bucket_counts.select(
        "length", "salt", (cumulative_count - F.col("count")).alias("before")
    )
    local_rank = (
        F.row_number().over(Window.partitionBy("length", "salt").orderBy(piece_hash))
        - 1
    )
    ranked = salted.withColumn("within", local_rank).join(
        F.broadcast(bucket_offsets), ["length", "salt"]
    )
    return ranked.withColumn("rank", F.col("before") + F.col("within"))


def _iter_slots(sequence_counts: Counter[Configuration]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and sequence placement for each configuration and piece length."""
    next_rank, first_sequence = Counter(), 0
    for configuration, n_sequences in sorted(sequence_counts.items(), reverse=True):
        offset = 0
        for length, per_sequence in Counter(configuration).items():
            yield length, next_rank[
                length
            ], per_sequence * n_sequences, per_sequence, first_sequence, offset
            next_rank[length] += per_sequence * n_sequences
            offset += per_sequence * length
        first_sequence += n_sequences
