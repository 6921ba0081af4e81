"""Helpers for comparing Spark results with DuckDB, pandas and NumPy."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from parcelcast.plans.common_sql import joined_sales

TABLE_NAMES = (
    "properties_2016",
    "properties_2017",
    "transactions_2016",
    "transactions_2017",
    "scoring_template",
    "prior_scores",
    "transaction_lines",
    "property_lines",
    "run_log",
    "run_entries",
    "run_records",
)


def data_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_NAMES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return pa.table(connection.sql(sql).arrow())


def sql_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    return run_sql(sql, data_dir).to_pandas()


def read_labelled_sales(data_dir: str, year: int) -> pd.DataFrame:
    return sql_to_pandas(
        f"FROM {joined_sales(year)} WHERE logerror NOT NULL ORDER BY txn_id", data_dir
    )


def read_forecast(path: str) -> pd.DataFrame:
    parts = (
        pd.read_csv(part, float_precision="round_trip")
        for part in Path(path).glob("*.csv")
    )
    return pd.concat(parts).sort_values("ParcelId")


def fit_least_squares(
    x: pd.DataFrame, y: pd.Series
) -> Callable[[pd.DataFrame], np.ndarray]:
    """Fit a least-squares predictor with NumPy, ignoring constant and all-null columns."""
    non_constant = (x.nunique() > 1).to_numpy()
    features = x.to_numpy(float)[:, non_constant]
    means = features.mean(axis=0)
    stds = features.std(axis=0)
    weights = np.linalg.lstsq((features - means) / stds, y - y.mean(), rcond=1e-11)[0]
    return (
        lambda rows: y.mean()
        + (rows.to_numpy(float)[:, non_constant] - means) / stds @ weights
    )


def read_table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(Path(data_dir) / f"{name}.parquet")


def write_variant(
    source_dir: str, target_dir: Path, sql_overrides: Mapping[str, str]
) -> str:
    """Copy the tables, replacing those in ``sql_overrides`` with query results from the source tables."""
    target_dir.mkdir(exist_ok=True)
    for name in TABLE_NAMES:
        table = read_table(source_dir, name)
        if name in sql_overrides:
            table = run_sql(sql_overrides[name], source_dir).cast(table.schema)
        pq.write_table(table, target_dir / f"{name}.parquet")
    return str(target_dir)


def to_pandas(rows: DataFrame, *sort_columns: str) -> pd.DataFrame:
    result = rows.toArrow().to_pandas()
    return (
        result.sort_values(list(sort_columns), ignore_index=True)
        if sort_columns
        else result
    )


def tuples(rows: DataFrame) -> list[tuple]:
    return [tuple(row) for row in rows.orderBy(*rows.columns).collect()]


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (f.name, "ascending") for f in actual.schema if not pa.types.is_floating(f.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert (
                actual_col.is_null().to_pylist() == expected_col.is_null().to_pylist()
            ), field.name
            tolerance = 1e-9 if field.type == pa.float64() else 1e-6
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                1e-12,
                err_msg=field.name,
            )
        else:
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist(), strict=True)
            assert not (mismatches := [pair for pair in pairs if pair[0] != pair[1]]), (
                field,
                mismatches[:5],
            )


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
