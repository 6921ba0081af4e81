"""Small test corpora and helpers. All text is synthetic."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from parcelcast.session import create_lookup_df

SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sé", "ño", "the", "ing", "ber", "ü", "on")
# Column names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "size",
    "shard",
    "slot",
    "score",
    "spans",
    "copies",
    "target",
    "kept",
    "n_words",
    "text_hash",
    "source_key",
    "block",
    "node",
    "label",
    "start",
    "piece",
    "value",
    "key",
    "odd.name",
)


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_rows() -> list[tuple[int | None, str | None, str | None]]:
    """Return rows with nulls in each column, blank and long texts, and duplicate IDs and rows."""
    rng = random.Random(5)
    duplicate_row = (903, random_text(rng, 60), "a")
    return [
        (900, None, "a"),
        (901, "", None),
        (902, " \t\r\n\v\f", "b"),
        duplicate_row,
        duplicate_row,
        (903, random_text(rng, 50), "b"),
        (None, random_text(rng, 40), None),
        (None, random_text(rng, 45), "a"),
        (None, None, None),
        (904, random_text(rng, 30_000), "É"),
        (905, "x" * 20_000, "a"),
        (-(2**63), "漢字 😀 wide\xa0space\u2003and\x1cothers\x00 ", ""),
        (2**63 - 1, "one", "B"),
    ]


def rows_from_texts(texts: Iterable[str | None]) -> list[tuple[int, str | None, str]]:
    return [(doc_id, text, "a") for doc_id, text in enumerate(texts)]


def corpus(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a three-partition DataFrame of documents that includes all ``CONFLICTING_COLUMNS``."""
    df = create_lookup_df(
        spark, rows, "doc_id long, text string, source string"
    ).repartition(3)
    return df.selectExpr("*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS))


def preserved_columns(df: DataFrame) -> set[str]:
    return {name for name, value in df.first().asDict().items() if value == "own"}


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def component_min_ids(
    n_rows: int, edges: Iterable[tuple[int, int]], ids: Sequence[int | None]
) -> list:
    """Return the minimum non-null ID in each row's connected component."""
    components = [{row} for row in range(n_rows)]
    for left, right in edges:
        if components[left] is not components[right]:
            for row in (merged := components[left] | components[right]):
                components[row] = merged
    return [
        min({ids[row] for row in component} - {None}, default=None)
        for component in components
    ]


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / name))


def reference_token_ids(
    tokenizer: Tokenizer, text: str | None, eos_id: int
) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()
