"""Deterministic sampling and splitting, expressed as filter conditions on a unique key.

Rows are sampled by a seeded hash of their key. An exact-size sample takes the lowest hashes: it
finds the hash threshold for that size and filters each partition against it. Rows are never
sorted or shuffled, and the result is independent of row order and partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelcast.operators.quantiles import values_at_ranks
from parcelcast.session import cached

DEFAULT_SEED = 42

# A stratum's filter condition and sampling fraction. Strata must not overlap.
Stratum = tuple[Column, float]


def exact_sample_condition(
    df: DataFrame, key: str, strata: Sequence[Stratum], seed: int = DEFAULT_SEED
) -> Column:
    """Return a condition selecting an exact fraction of each stratum. Sizes round half to even."""
    key_hash = _sampling_hash(key, seed)
    size_fns = [_sample_size_fn(fraction) for _, fraction in strata]
    hashes_df = df.select(
        *(
            F.when(condition, key_hash).alias(f"lot_{index}")
            for index, (condition, _) in enumerate(strata)
        )
    )
    with cached(hashes_df):
        thresholds = values_at_ranks(
            hashes_df, list(zip(map(F.col, hashes_df.columns), size_fns, strict=True))
        )
    return _within_thresholds(
        key_hash, [condition for condition, _ in strata], thresholds
    )


def bernoulli_sample_condition(
    key: str, strata: Sequence[Stratum], seed: int = DEFAULT_SEED
) -> Column:
    """Return a condition selecting each row with probability equal to its stratum's fraction.

    Sizes are approximate, but rows are sampled independently, so selection is stable as data grows.
    """
    hash_counts = [_sample_size_fn(fraction)(2**64) for _, fraction in strata]
    thresholds = [count - 1 - 2**63 if count else None for count in hash_counts]
    return _within_thresholds(
        _sampling_hash(key, seed), [condition for condition, _ in strata], thresholds
    )


def sample(
    df: DataFrame, key: str, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample an exact fraction of the rows without replacement."""
    return df.filter(exact_sample_condition(df, key, [(F.lit(True), fraction)], seed))


def split(
    df: DataFrame, key: str, strata: Sequence[Stratum], seed: int = DEFAULT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into a stratified sample and the remaining rows."""
    is_sampled = exact_sample_condition(df, key, strata, seed)
    return df.filter(is_sampled), df.filter(~is_sampled)


def oversample_counts(
    df: DataFrame,
    key: str,
    condition: Column,
    fraction: float,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Return each row's copy count: 2 for a fraction of the rows matching ``condition``, else 1."""
    return 1 + exact_sample_condition(df, key, [(condition, fraction)], seed).cast(
        "int"
    )


def oversample(
    df: DataFrame,
    key: str,
    condition: Column,
    fraction: float,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return all rows, duplicating a fraction of those matching ``condition``."""
    n_copies = oversample_counts(df, key, condition, fraction, seed)
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1), n_copies))).drop(
        "_copy"
    )


def undersample_condition(
    df: DataFrame,
    key: str,
    always_keep: Column,
    keep_fraction: float,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Return a condition selecting all rows matching ``always_keep`` and a fraction of the rest."""
    always_keep = F.coalesce(always_keep, F.lit(False))
    return always_keep | exact_sample_condition(
        df, key, [(~always_keep, keep_fraction)], seed
    )


def undersample(
    df: DataFrame,
    key: str,
    always_keep: Column,
    keep_fraction: float,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return all rows matching ``always_keep`` and a fraction of the rest."""
    return df.filter(undersample_condition(df, key, always_keep, keep_fraction, seed))


def contiguous_split_index(
    df: DataFrame, key: str, end_fns: Sequence[Callable[[int], int]]
) -> Column:
    """Return each row's 0-based split index, for contiguous splits ordered by a unique key.

    Each function in ``end_fns`` maps the row count to the position where its split ends. Rows
    after the last end position form the final split.
    """
    sort_key = F.col(key).cast("bigint")
    boundaries = values_at_ranks(df, [(sort_key, end_fn) for end_fn in end_fns])
    past_boundary = (
        F.lit(1) if bound is None else (sort_key > bound).cast("int")
        for bound in boundaries
    )
    return sum(past_boundary, F.lit(0))


def contiguous_fold_index(df: DataFrame, key: str, n_folds: int) -> Column:
    """Return each row's 0-based fold index, for contiguous folds in key order."""
    if n_folds < 2:
        raise ValueError(f"need at least 2 folds, not {n_folds}")
    end_fns = [
        lambda n, fold=fold: fold_end(n, fold, n_folds) for fold in range(1, n_folds)
    ]
    return contiguous_split_index(df, key, end_fns)


def fold_end(n_rows: int, fold: int, n_folds: int) -> int:
    """Return the end position of a 1-based fold. Remainder rows go to the first folds."""
    fold_size, remainder = divmod(n_rows, n_folds)
    return fold * fold_size + min(fold, remainder)


def _sampling_hash(key: str, seed: int) -> Column:
    # The hash is one-to-one for bigint keys, so there are no collisions.
    return F.xxhash64(F.lit(seed).cast("bigint"), key)


def _sample_size_fn(fraction: float) -> Callable[[int], int]:
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {fraction}")
    return lambda count: round(Fraction(str(fraction)) * count)


def _within_thresholds(
    key_hash: Column, conditions: Sequence[Column], thresholds: Sequence[int | None]
) -> Column:
    is_sampled = F.lit(False)
    for condition, threshold in zip(conditions, thresholds, strict=True):
        if threshold is not None:
            is_sampled = F.when(condition, key_hash <= threshold).otherwise(is_sampled)
    return is_sampled
