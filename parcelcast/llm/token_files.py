"""Read and write a corpus as Huffman-encoded token ids, ordered by document id.

The output directory contains two Parquet tables, so it works on any file system Spark can write to.

- ``code`` lists each observed ``token_id`` with its ``n_bits``, which defines the canonical code.
- ``blocks`` has one row per run of complete documents, in numbered partitions. Each block can be
  decoded independently: ``start`` is its global token offset, ``doc_ids`` and ``lengths`` describe
  its documents, ``bits`` holds their codewords, and ``checkpoints`` holds the bit offsets where
  decoding can start.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.llm.arrays import to_binary_array, lengths_to_offsets, slice_by_size
from parcelcast.llm.documents import select_identity_and_text
from parcelcast.llm.huffman import HuffmanCode, compute_code_lengths
from parcelcast.llm.storing import LONG_ROW_OPTIONS, scratch_tables
from parcelcast.llm.tokens import ID_TYPE, make_encoder_provider
from parcelcast.session import create_lookup_df
from parcelcast.storage import Location
from parcelcast.workers import settle_worker

BLOCK_TOKENS = 1 << 18

CODE_SCHEMA = "token_id long, n_bits long"
BLOCK_SCHEMA = (
    "part string, start long, doc_ids array<long>, lengths array<long>, "
    "checkpoints array<long>, bits binary"
)
RAW_BLOCK_SCHEMA = (
    "part int, start long, n_tokens long, doc_ids array<long>, lengths array<long>, ids binary, "
    "token_ids array<long>, counts array<long>"
)


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    *,
    max_bits: int = 20,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each text, append ``end_id``, and write the ids Huffman-encoded by frequency.

    Documents are sorted by ascending id (nulls last), then by text hash. Duplicate rows are kept.
    Null or empty text produces only ``end_id``, and a long text extends its block rather than
    being split. Empty input produces files with no documents. Other columns are dropped.
    The output directory is published atomically and must not already exist.
    """
    spark = documents.sparkSession
    parent, _, name = path.rstrip("/").rpartition("/")
    if Location(spark, path).exists():
        raise FileExistsError(path)
    with scratch_tables(spark, "token-ids") as materialize:
        raw_blocks = materialize(
            _build_raw_blocks(documents, tokenizer_file, end_id, block_tokens)
        )
        block_counts = raw_blocks.select(F.inline(F.arrays_zip("token_ids", "counts")))
        total_counts = sorted(block_counts.groupBy("token_ids").sum("counts").collect())
        token_ids, counts = np.array(total_counts, np.int64).reshape(-1, 2).T
        code_lengths = compute_code_lengths(counts, max_bits)
        blocks = _encode_blocks(
            _with_global_offsets(raw_blocks), HuffmanCode(token_ids, code_lengths)
        )
        with Location(spark, parent or ".").publishing(name) as staging_path:
            code_table = create_lookup_df(
                spark, zip(token_ids.tolist(), code_lengths.tolist()), CODE_SCHEMA
            )
            code_table.coalesce(1).write.parquet(f"{staging_path}/code")
            writer = blocks.sortWithinPartitions("part", "start").write.options(
                **LONG_ROW_OPTIONS
            )
            writer.parquet(
                f"{staging_path}/blocks", partitionBy="part", compression="none"
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode token files into one row per document: ``doc_id``, ``start``, ``n_tokens``, ``ids``.

    ``start`` is the document's global token offset. ``ids`` holds little-endian unsigned
    32-bit integers, including the end-of-document id.
    """
    code_rows = spark.read.schema(CODE_SCHEMA).parquet(f"{path}/code").collect()
    code = HuffmanCode(*np.array(code_rows, np.int64).reshape(-1, 2).T)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settle_worker()
        for block in _rows(batches):
            offsets = lengths_to_offsets(block["lengths"].values.to_numpy())
            checkpoints = block["checkpoints"].values.to_numpy()
            ids = code.decode(block["bits"].as_buffer(), checkpoints, offsets[-1])
            columns = {
                "doc_id": block["doc_ids"].values,
                "start": block["start"].as_py() + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(ids.astype(ID_TYPE, copy=False), offsets),
            }
            yield pa.record_batch(columns)

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    return blocks.mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def _build_raw_blocks(
    documents: DataFrame, tokenizer_file: str, end_id: int, block_tokens: int
) -> DataFrame:
    """Build blocks of token ids with their counts. ``start`` is relative to each sorted partition."""
    get_encoder = make_encoder_provider(documents.sparkSession, tokenizer_file)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch, ids, offsets in get_encoder().encode_batches(batches, end_id):
            lengths = np.diff(offsets)
            for chunk in slice_by_size(lengths, block_tokens):
                block_token_ids = ids[offsets[chunk.start] : offsets[chunk.stop]]
                counts = np.bincount(block_token_ids)
                columns = {
                    "part": batch["part"][:1],
                    "start": [start],
                    "n_tokens": [len(block_token_ids)],
                    "doc_ids": pa.array([batch["doc_id"][chunk]], pa.list_(pa.int64())),
                    "lengths": [lengths[chunk]],
                    "ids": [block_token_ids.tobytes()],
                    "token_ids": [np.flatnonzero(counts)],
                    "counts": [counts[counts > 0]],
                }
                yield pa.record_batch(columns)
                start += len(block_token_ids)

    sort_cols = [F.asc_nulls_last("doc_id"), F.asc("text_hash")]
    sorted_documents = (
        select_identity_and_text(documents)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    return sorted_documents.withColumn("part", F.spark_partition_id()).mapInArrow(
        tokenize, RAW_BLOCK_SCHEMA
    )


def _with_global_offsets(raw_blocks: DataFrame) -> DataFrame:
    """Convert ``start`` to a global token offset, collecting only one total per partition."""
    partition_sizes = dict(sorted(raw_blocks.groupBy("part").sum("n_tokens").collect()))
    offset_rows = zip(
        partition_sizes, itertools.accumulate(partition_sizes.values(), initial=0)
    )
    partition_offsets = create_lookup_df(
        raw_blocks.sparkSession, offset_rows, "part int, before long"
    )
    return raw_blocks.join(F.broadcast(partition_offsets), "part").select(
        F.format_string("%08d", "part").alias("part"),
        (F.col("before") + F.col("start")).alias("start"),
        "doc_ids",
        "lengths",
        "ids",
    )


def _encode_blocks(raw_blocks: DataFrame, code: HuffmanCode) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settle_worker()
        for batch in batches:
            for row_index, ids in enumerate(batch["ids"]):
                bits, checkpoints = code.encode(np.frombuffer(ids.as_buffer(), ID_TYPE))
                block = batch.drop_columns("ids").slice(row_index, 1)
                block = block.append_column("checkpoints", [checkpoints])
                yield block.append_column("bits", [bits])

    return raw_blocks.mapInArrow(encode, BLOCK_SCHEMA)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return itertools.chain.from_iterable(batch.to_struct_array() for batch in batches)
