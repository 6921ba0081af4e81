"""Flag expressions that never return null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TRUE_PATTERN = r"(?i)\A *(?:y|yes|t|true|1) *\z"
NO_AIR_CONDITIONING = 5


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def membership_flag(value: Column, members: Sequence) -> Column:
    """Return 1 if the value is in ``members``, otherwise 0."""
    return indicator(value.isin(*members))


def strict_flag(value: Column) -> Column:
    """Return true only for boolean true. Nulls and all strings yield false."""
    return (F.typeof(value) == "boolean") & value.try_cast("boolean").eqNullSafe(True)


def lenient_flag(value: Column, if_null: bool = False) -> Column:
    """Return true for boolean true or y/yes/t/true/1, ignoring case and surrounding spaces."""
    return F.coalesce(value.cast("string").rlike(TRUE_PATTERN), F.lit(if_null))


def amenity_flag() -> Column:
    """Return 1 for homes with a garage and a pool, unless known to have no air conditioning."""
    return indicator(
        (F.col("garagecarcnt") > 0)
        & (F.col("pooltypeid10") > 0)
        & ~F.col("airconditioningtypeid").eqNullSafe(NO_AIR_CONDITIONING)
    )
