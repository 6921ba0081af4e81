"""Names and learned values as SQL text.

Every ``Column`` operation is a round trip to the JVM, so expressions over a hundred features or
a thousand learned values are written as text and handed over in one call.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Scalar = bool | int | float | str | None


def quoted(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar) -> str:
    """A value as a SQL literal that reads back exactly."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, int):
        return f"({value}L)"
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, str):
        return f"string(X'{value.encode().hex()}')"
    raise TypeError(f"cannot write a {type(value).__name__} as a SQL literal")


def array_literal(values: Iterable[Scalar]) -> Column:
    """A constant array."""
    return F.expr(f"array({', '.join(map(literal, values))})")


def double_value_sql(name: str, missing: float | None = None) -> str:
    """A column as a double, with ``missing`` in place of null and NaN."""
    gap = f"double({literal(missing)})"
    return f"coalesce(nanvl(double({quoted(name)}), {gap}), {gap})"


def double_array(columns: Iterable[str], missing: float | None = None) -> Column:
    """The columns as one array of doubles, with ``missing`` in place of null and NaN."""
    return F.expr(
        f"array({', '.join(double_value_sql(name, missing) for name in columns)})"
    )


def weighted_sum_sql(weights: Mapping[str, float], constant: float) -> str:
    """The constant plus each named column times its weight. Columns of weight 0 are not read."""
    terms = [
        f"{literal(weight)} * {quoted(name)}"
        for name, weight in weights.items()
        if weight
    ]
    return " + ".join([literal(constant), *terms])
