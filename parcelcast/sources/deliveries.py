"""Parsing and loading of delivered CSV files, as rows of ``file_name``, ``line_no`` and ``line``.

Line 1 of each file is its header, and column order may vary between files. Redelivered lines are
deduplicated. Parsing is distributed by line, so no file has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.functions.literals import array_literal, quoted
from parcelcast.functions.text import csv_cells, parse_as, strip_carriage_return
from parcelcast.operators.columns import with_expressions
from parcelcast.operators.joins import lookup_join
from parcelcast.session import cached, run_concurrently
from parcelcast.sources.appends import AppendTable

LINE_KEY = ("file_name", "line_no")
OK = "ok"
BAD_HEADER = "bad_header"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"


def extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's line 1, if present, as a ``header`` array (null for an unclosed quote)."""
    header_lines = (
        lines.filter(F.col("line_no") == 1).select("file_name", "line").distinct()
    )
    cells = csv_cells(strip_carriage_return(F.col("line")))
    return header_lines.select("file_name", cells.alias("header"))


def extract_body_lines(lines: DataFrame) -> DataFrame:
    """Return the deduplicated, non-empty lines after the header."""
    line = strip_carriage_return(F.col("line"))
    body_lines = lines.filter((F.col("line_no") > 1) & ~F.col("line").isin("", "\r"))
    return body_lines.select(*LINE_KEY, line.alias("line")).distinct()


def parse_lines(lines: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Assign each body line a ``status`` and cast valid lines to the declared types.

    The status is the first match among ``bad_header`` (header missing, or not listing each column
    exactly once), ``bad_shape`` (an unclosed quote, or a cell count that differs from the header),
    ``bad_value`` (a non-empty cell that cannot be parsed as its type) and ``ok``.

    Cache or materialize the result before filtering it, or each filter reparses the lines.
    """
    return _validate_and_cast(
        _with_header_layout(extract_body_lines(lines), extract_headers(lines), types),
        types,
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Return one row per file and column, with the narrowest type that fits all its values.

    Lines with an unclosed quote, or a cell count that differs from the header, are ignored.
    """

    def explode_cells(df: DataFrame, array_col: str, output_col: str) -> DataFrame:
        width = F.size(array_col).alias("width")
        return df.select(
            "file_name", width, F.posexplode(array_col).alias("place", output_col)
        )

    def all_parse_as(dtype: str) -> Column:
        return F.bool_and(is_empty | parse_as(F.col("cell"), dtype).isNotNull()).alias(
            f"all_{dtype}"
        )

    is_empty = F.col("cell") == ""
    join_keys = ["file_name", "width", "place"]
    # Wrapping the split in a generator stops the optimizer from copying it into inferred filters.
    split_lines = extract_body_lines(lines).withColumn(
        "cells", F.explode(F.array(csv_cells(F.col("line"))))
    )
    # Aggregate per width before joining to the headers, so only the aggregates are joined.
    column_stats = (
        explode_cells(split_lines, "cells", "cell")
        .groupBy(*join_keys)
        .agg(
            F.count_if(~is_empty).alias("n_values"),
            F.count_if(is_empty).alias("n_missing"),
            *map(all_parse_as, ("bigint", "double", "boolean")),
        )
    )
    inferred_type = (
        F.when(F.col("n_values") == 0, "double")
        .when(F.col("all_bigint"), "long")
        .when(F.col("all_double"), "double")
        .when(F.col("all_boolean"), "boolean")
        .otherwise("string")
    )
    return (
        explode_cells(extract_headers(lines), "header", "column_name")
        .join(column_stats, join_keys, "left")
        .fillna(0, ["n_values", "n_missing"])
        .select(
            "file_name",
            (F.col("place") + 1).alias("column_no"),
            "column_name",
            inferred_type.alias("inferred_type"),
            "n_values",
            "n_missing",
        )
    )


class DeliveryStore:
    """A typed table of accepted rows and a quarantine table of rejected lines, in one folder.

    Each table deduplicates lines on write, so a load interrupted at any point is safe to retry.
    A line with an empty cell in a ``required`` column is rejected as ``bad_value``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        types: Mapping[str, str],
        required: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._types = types
        self._required = required
        self._accepted, self._quarantine, self._headers, self._early = (
            AppendTable(spark, f"{folder}/{name}", "file_name")
            for name in ("accepted", "quarantine", "headers", "early_lines")
        )

    def load_files(self, lines: DataFrame) -> None:
        """Load complete files, rejecting all lines of any file without a header."""
        self._store(
            _with_header_layout(
                extract_body_lines(lines), extract_headers(lines), self._types
            )
        )

    def load_lines(self, lines: DataFrame) -> None:
        """Load lines incrementally, buffering those that arrive before their header."""
        with cached(lines):
            new_headers, body = extract_headers(lines), extract_body_lines(lines)
            self._headers.append_new(new_headers, ["file_name"])
            if self._early.loads():
                buffered_lines = _with_header_flag(
                    self._early.read_matching(new_headers), new_headers
                )
                body = body.union(
                    buffered_lines.filter("headed").select(*body.columns)
                ).distinct()
            headers = self._headers.read_matching(lines)
            with cached(
                _with_header_layout(body, headers, self._types)
            ) as lines_with_layout:
                has_header = F.col("header_ok").isNotNull()
                self._store(lines_with_layout.filter(has_header))
                self._early.append_new(
                    lines_with_layout.filter(~has_header).select(*body.columns),
                    LINE_KEY,
                )

    def accepted(self) -> DataFrame:
        """Return the accepted, typed rows with their file name and line number."""
        return self._accepted.read()

    def rejected(self) -> DataFrame:
        """Return quarantined lines with their status, plus lines still waiting for a header."""
        rejected = self._quarantine.read()
        if not self._early.loads():
            return rejected
        pending_lines = _with_header_flag(
            self._early.read(), self._headers.read()
        ).filter(F.isnull("headed"))
        return rejected.union(
            pending_lines.select(*LINE_KEY, "line", F.lit(BAD_HEADER))
        )

    def _store(self, lines_with_layout: DataFrame) -> None:
        is_valid = F.col("status") == OK
        parsed_df = _validate_and_cast(lines_with_layout, self._types, self._required)
        with cached(
            parsed_df.withColumn("line", F.when(~is_valid, F.col("line")))
        ) as parsed_df:
            writes = [
                (self._accepted, parsed_df.filter(is_valid).drop("line", "status")),
                (
                    self._quarantine,
                    parsed_df.filter(~is_valid).select(*LINE_KEY, "line", "status"),
                ),
            ]
            run_concurrently(
                self._spark,
                lambda write: write[0].append_new(write[1], LINE_KEY),
                writes,
            )


def _with_header_flag(lines: DataFrame, headers: DataFrame) -> DataFrame:
    files_with_header = headers.select("file_name", F.lit(True).alias("headed"))
    return lookup_join(lines, files_with_header, "file_name", spread_by="line_no")


def _with_header_layout(
    body: DataFrame, headers: DataFrame, types: Mapping[str, str]
) -> DataFrame:
    """Join each line to its header's validity flag, column count and column positions."""
    header = F.col("header")
    declared_cols = array_literal(types)
    matched_cols = F.filter(header, lambda cell: F.array_contains(declared_cols, cell))
    positions = F.transform(
        declared_cols, lambda name: F.array_position(header, name).cast("int") - 1
    )
    layouts = headers.select(
        "file_name",
        F.sort_array(matched_cols)
        .eqNullSafe(F.sort_array(declared_cols))
        .alias("header_ok"),
        F.array_size(header).alias("width"),
        positions.alias("places"),
    )
    return lookup_join(body, layouts, "file_name", spread_by="line_no")


def _validate_and_cast(
    lines_with_layout: DataFrame, types: Mapping[str, str], required: Sequence[str] = ()
) -> DataFrame:
    text_cols = {name: f"_text_{i}" for i, name in enumerate(types)}
    value_cols = {name: f"_value_{i}" for i, name in enumerate(types)}
    df = with_expressions(
        lines_with_layout.withColumn("cells", csv_cells(F.col("line"))),
        {
            text_col: f"nullif(get(cells, places[{i}]), '')"
            for i, text_col in enumerate(text_cols.values())
        },
    )
    df = df.withColumns(
        {
            value_cols[name]: parse_as(F.col(text_cols[name]), dtype)
            for name, dtype in types.items()
        }
    )
    cast_failures = [
        f"{text_cols[name]} IS NOT NULL AND {value_cols[name]} IS NULL"
        for name in types
    ]
    missing_required = [f"{value_cols[name]} IS NULL" for name in required]
    status = (
        F.when(~F.col("header_ok").eqNullSafe(True), BAD_HEADER)
        .when(~F.array_size("cells").eqNullSafe(F.col("width")), BAD_SHAPE)
        .when(F.expr(" OR ".join(cast_failures + missing_required)), BAD_VALUE)
        .otherwise(OK)
    )
    return df.withColumn("status", status).selectExpr(
        *LINE_KEY,
        "line",
        "status",
        *(
            f"if(status = '{OK}', {value_cols[name]}, NULL) AS {quoted(name)}"
            for name in types
        ),
    )
