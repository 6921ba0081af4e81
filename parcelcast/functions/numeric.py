"""Safe arithmetic that returns null for non-finite results, and regression metrics."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelcast.functions.literals import literal, quoted


def finite_or_null(value: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return F.when(F.abs(value) < math.inf, value)


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Divide two columns, returning null for a zero divisor or a non-finite result."""
    return finite_or_null(F.try_divide(dividend, divisor))


def shifted_log(value: Column, shift: float = 1.0) -> Column:
    """Return ln(value + shift), or null unless the sum is positive and finite."""
    return finite_or_null(F.log(value + shift))


def round_float(value: Column, decimals: int) -> Column:
    """Round in floating point to avoid the decimal conversion in Spark's ``round``."""
    scale = 10.0**decimals
    # Adding zero normalizes -0.0 to 0.0.
    return F.rint(value * scale) / scale + 0.0


def bin_index(column: str, edges: Sequence[float]) -> Column:
    """Return the zero-based, right-closed bin index by counting edges strictly below the value."""
    comparisons = [f"int({literal(edge)} < {quoted(column)})" for edge in edges]
    return F.expr(" + ".join(comparisons) or f"nvl2({quoted(column)}, 0, NULL)")


def strictly_between(value: Column, bounds: tuple[float, float]) -> Column:
    """Check whether the value is within ``bounds``, exclusive at both ends."""
    lower, upper = bounds
    return (value > lower) & (value < upper)


def sample_std(value: Column) -> Column:
    """Compute the sample standard deviation as an aggregate.

    Returns null for fewer than two values, and exactly 0 if all values are equal.
    """
    all_equal = (F.count(value) > 1) & (F.min(value) == F.max(value))
    return F.when(all_equal, 0.0).otherwise(F.stddev_samp(value))


def mean_absolute_error(label: Column, prediction: Column) -> Column:
    """Compute the mean absolute error (MAE) as an aggregate, skipping rows with either null."""
    return F.avg(F.abs(label - prediction))


def r_squared(label: Column, prediction: Column) -> Column:
    """Compute the coefficient of determination (R-squared) as an aggregate."""
    residual = label - prediction
    return 1 - F.try_divide(F.avg(residual * residual), F.var_pop(label))
