"""Select, validate, cast and fill columns. None of these helpers triggers a job or a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from parcelcast.functions.literals import Scalar, double_array, literal, quoted
from parcelcast.functions.numeric import shifted_log

# Substrings used to infer a column's role from its name. A name may match several roles.
ID_FRAGMENTS = ("id", "flag", "has")
COUNT_FRAGMENTS = ("cnt", "year", "nbr", "number")
EXCLUDED_FRAGMENTS = ("census", "tude", "error")
ROLES = ("id", "count", "tax", "excluded", "continuous")


class MissingColumnError(ValueError):
    """Raised when a DataFrame is missing a required column."""


def require_columns(
    rows: DataFrame, columns: Iterable[str], table_name: str = "the table"
) -> None:
    """Raise ``MissingColumnError`` if any of the given columns is missing."""
    present = set(rows.columns)
    if missing := [name for name in columns if name not in present]:
        raise MissingColumnError(
            f"{table_name} lacks the columns: {', '.join(missing)}"
        )


def select_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns in the order listed."""
    require_columns(rows, columns)
    return rows.selectExpr(*map(quoted, columns))


def drop_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the given columns. Unlike ``DataFrame.drop``, raise if a column does not exist."""
    require_columns(rows, columns)
    return rows.drop(*columns)


def align_columns(rows: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Select the same columns as ``reference_df``, in the same order."""
    return select_columns(rows, reference_df.columns)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def numeric_columns(rows: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the names of the numeric columns in schema order."""
    excluded = set(exclude)
    return [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, NumericType) and field.name not in excluded
    ]


def infer_column_roles(name: str) -> set[str]:
    """Infer a column's roles from its name, defaulting to continuous if none match."""
    role_matches = {
        "id": name == "fips" or any(fragment in name for fragment in ID_FRAGMENTS),
        "count": any(fragment in name for fragment in COUNT_FRAGMENTS),
        "tax": "tax" in name and "flag" not in name,
        "excluded": any(fragment in name for fragment in EXCLUDED_FRAGMENTS),
    }
    return {role for role, matched in role_matches.items() if matched} or {"continuous"}


def columns_with_role(columns: Iterable[str], *roles: str) -> list[str]:
    """Return the columns matching any of the given roles, once each and in input order."""
    if unknown := set(roles) - set(ROLES):
        raise ValueError(f"unknown roles {sorted(unknown)}; choose from {ROLES}")
    return [name for name in columns if infer_column_roles(name) & set(roles)]


def with_expressions(rows: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns using SQL expressions, each evaluated against the original columns."""
    projections = {**{name: quoted(name) for name in rows.columns}, **expressions}
    return rows.selectExpr(
        *(f"{sql} AS {quoted(name)}" for name, sql in projections.items())
    )


def unpivot_columns(
    rows: DataFrame, columns: Sequence[str], *keep: Column
) -> DataFrame:
    """Unpivot to long format, with the column index in ``series`` and a double in ``value``.

    Aggregating by ``series`` keeps the query plan small regardless of the number of columns.
    """
    # Build the array first so the generator stays in whole-stage codegen with over 100 columns.
    packed_df = rows.select(*keep, double_array(columns).alias("_cells"))
    return packed_df.select(
        "*", F.posexplode_outer("_cells").alias("series", "value")
    ).drop("_cells")


def map_columns(
    rows: DataFrame, columns: Sequence[str], func: Callable[[Column], Column]
) -> DataFrame:
    """Replace each of the given columns with the result of applying ``func`` to it."""
    require_columns(rows, columns)
    return rows.withColumns({name: func(F.col(quoted(name))) for name in columns})


def nan_to_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    float_fields = [
        (name, dtype) for name, dtype in rows.dtypes if dtype in ("double", "float")
    ]
    return with_expressions(
        rows,
        {name: f"nanvl({quoted(name)}, {dtype}(NULL))" for name, dtype in float_fields},
    )


def fill_constant(rows: DataFrame, columns: Sequence[str], value: Scalar) -> DataFrame:
    """Fill nulls in the given columns with a constant, preserving their data types."""
    require_columns(rows, columns)
    dtypes = dict(rows.dtypes)
    return with_expressions(
        rows,
        {
            name: f"coalesce({quoted(name)}, CAST({literal(value)} AS {dtypes[name]}))"
            for name in columns
        },
    )


def multiply_columns(
    rows: DataFrame, columns: Sequence[str], factor: float
) -> DataFrame:
    """Multiply the given columns by ``factor``."""
    return map_columns(rows, columns, lambda value: value * factor)


def log_columns(
    rows: DataFrame, columns: Sequence[str], shift: float = 2.0
) -> DataFrame:
    """Apply the log transform ln(x + shift) to the given columns."""
    return map_columns(rows, columns, lambda value: shifted_log(value, shift))


def rescale_columns(rows: DataFrame, divisors: Mapping[str, float]) -> DataFrame:
    """Divide each named column by its divisor."""
    require_columns(rows, divisors)
    return rows.withColumns(
        {name: F.col(name) / divisor for name, divisor in divisors.items()}
    )


def float32_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the given columns to 32-bit floats. Out-of-range values become null."""
    require_columns(rows, columns)
    cast_template = "if(abs(float({0})) < float('inf'), float({0}), NULL)"
    return with_expressions(
        rows, {name: cast_template.format(quoted(name)) for name in columns}
    )


def downcast_numeric_columns(rows: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Downcast doubles and longs not in ``keep`` to 32 bits. Out-of-range values become null."""
    excluded = set(keep)
    dtypes = [(name, dtype) for name, dtype in rows.dtypes if name not in excluded]
    rows = float32_columns(rows, [name for name, dtype in dtypes if dtype == "double"])
    long_columns = [name for name, dtype in dtypes if dtype == "bigint"]
    return map_columns(rows, long_columns, lambda value: value.try_cast("int"))
