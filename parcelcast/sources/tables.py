"""Readers for a run's input tables, stored as Parquet or as CSV files with a header row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast import schema
from parcelcast.functions.literals import quoted
from parcelcast.functions.text import parse_as
from parcelcast.operators.columns import (
    nan_to_null,
    require_columns,
    select_columns,
    union_by_name,
)
from parcelcast.operators.joins import lookup_join
from parcelcast.operators.ordering import with_running_weight
from parcelcast.operators.partitioning import repartition_for_parallelism
from parcelcast.schema import LABEL, PARCEL_ID, SALE_ID, YEARS
from parcelcast.storage import Location, materialize

DECLARED_TYPES = {
    **{f"transactions_{year}": schema.SALE_TYPES for year in YEARS},
    **{f"properties_{year}": schema.SNAPSHOT_TYPES for year in YEARS},
    "scoring_template": schema.TEMPLATE_TYPES,
    "prior_scores": schema.SCORE_TYPES,
    "transaction_lines": schema.LINE_TYPES,
    "property_lines": schema.LINE_TYPES,
    "run_log": schema.RUN_LOG_TYPES,
    "run_entries": schema.RUN_ENTRY_TYPES,
}
CSV_DIALECT = {"header": "true", "escape": '"'}
CSV_RENAMES = dict(zip(schema.TEMPLATE_CSV_HEADER, schema.TEMPLATE_TYPES, strict=True))


class Tables:
    """Reads input tables from ``<folder>/<name>.parquet`` or ``<folder>/<name>.csv``.

    Each path may be a single file or a folder. ``sources`` overrides individual tables with
    another path or a DataFrame. A read fails if a declared column is missing. NaN is converted
    to null, so downstream steps handle only one representation of missing values.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        sources: Mapping[str, str | DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self._folder = folder
        self._sources = dict(sources or {})
        self._opened: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        """Read the named table, reusing the DataFrame on later calls."""
        if name not in self._opened:
            declared_types = DECLARED_TYPES.get(name, {})
            source = self._source(name)
            if isinstance(source, DataFrame):
                df = source
            elif source.rstrip("/").endswith((".csv", ".csv.gz")):
                df = self._load_csv(name, source, declared_types)
            else:
                df = self.spark.read.parquet(source)
            require_columns(df, declared_types, name)
            self._opened[name] = nan_to_null(df)
        return self._opened[name]

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a Parquet table as a file stream, using its declared schema."""
        path = self._source(name)
        if isinstance(path, DataFrame):
            return nan_to_null(select_columns(path, DECLARED_TYPES[name]))
        if Location(self.spark, path).is_file():
            # The file source requires a folder or a glob, so match a single file with a glob.
            parent, separator, file_name = path.rpartition("/")
            path = f"{parent}{separator}{{{file_name}}}"
        reader = self.spark.readStream.schema(schema.ddl(DECLARED_TYPES[name]))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return nan_to_null(reader.parquet(path))

    def sales(self, year: int) -> DataFrame:
        """Return the sales for ``year``."""
        return self.read(f"transactions_{year}").select(*schema.SALE_TYPES)

    def labelled_sales(self, year: int) -> DataFrame:
        """Return the sales for ``year`` that have a non-null label."""
        return filter_labelled(self.sales(year))

    def all_sales(self) -> DataFrame:
        """Union both years' sales, recording each source table's year in ``source_year``."""
        return union_by_name(
            self.sales(year).withColumn("source_year", F.lit(year)) for year in YEARS
        )

    def snapshot(self, year: int, attributes: Sequence[str] | None = None) -> DataFrame:
        """Return the parcel snapshot for ``year`` with the given attributes (default: all)."""
        parcels = self.read(f"properties_{year}")
        return (
            parcels
            if attributes is None
            else select_columns(parcels, [PARCEL_ID, *attributes])
        )

    def with_attributes(
        self, sales: DataFrame, year: int, attributes: Sequence[str] | None = None
    ) -> DataFrame:
        """Join sales to the parcel attributes for ``year``; unmatched sales get nulls."""
        return lookup_join(
            sales, self.snapshot(year, attributes), PARCEL_ID, spread_by=SALE_ID
        )

    def stored_with_attributes(
        self, sales: DataFrame, year: int, attributes: Sequence[str] | None = None
    ) -> DataFrame:
        """Materialize :meth:`with_attributes` so repeated reads do not recompute the join."""
        return materialize(
            self.with_attributes(sales, year, attributes), "joined-sales"
        )

    def wanted_parcels(self) -> DataFrame:
        """Return the IDs of the parcels to score."""
        return self.read("scoring_template").select(F.col("parcel_id").alias(PARCEL_ID))

    def wanted_with_attributes(
        self, year: int, attributes: Sequence[str] | None = None
    ) -> DataFrame:
        """Join the parcels to score to their attributes for ``year``; unmatched ones get nulls."""
        return self.wanted_parcels().join(
            self.snapshot(year, attributes), PARCEL_ID, "left"
        )

    def parcels_to_score(
        self, year: int, attributes: Sequence[str] | None = None
    ) -> DataFrame:
        """Like :meth:`wanted_with_attributes`, repartitioned over all cores for costly scoring."""
        parcel_ids = repartition_for_parallelism(self.wanted_parcels(), PARCEL_ID)
        return parcel_ids.join(self.snapshot(year, attributes), PARCEL_ID, "left")

    def _source(self, name: str) -> str | DataFrame:
        if name in self._sources:
            return self._sources[name]
        if self._folder is not None:
            for extension in ("parquet", "csv"):
                location = (
                    Location(self.spark, str(self._folder)) / f"{name}.{extension}"
                )
                if location.exists():
                    return location.path
        raise FileNotFoundError(
            f"found neither {name}.parquet nor {name}.csv in {self._folder}"
        )

    def _load_csv(
        self, name: str, path: str, declared_types: Mapping[str, str]
    ) -> DataFrame:
        """Parse CSV input once and materialize it, since jobs repeatedly scan a few columns."""
        df = read_csv(self.spark, path, declared_types)
        require_columns(
            df, [column for column in declared_types if column != SALE_ID], name
        )
        if SALE_ID in declared_types and SALE_ID not in df.columns:
            df = _with_row_number(df, SALE_ID)
        return materialize(df, name)


def filter_labelled(sales: DataFrame) -> DataFrame:
    """Return the sales with a non-null label."""
    return sales.filter(F.col(LABEL).isNotNull())


def read_csv(
    spark: SparkSession, path: str, types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read CSV files with a header row, inferring the types of columns not listed in ``types``.

    The read fails if a value cannot be parsed as its type or if headers differ between files.
    """
    reader = spark.read.options(**CSV_DIALECT, mode="FAILFAST", enforceSchema="false")
    header = reader.csv(path).columns
    renames = {column: CSV_RENAMES.get(column, column) for column in header}
    dtypes = {column: (types or {}).get(name) for column, name in renames.items()}
    if None in dtypes.values():
        inferred_types = dict(reader.csv(path, inferSchema=True).dtypes)
        dtypes = {
            column: dtype or inferred_types[column] for column, dtype in dtypes.items()
        }
    integer_cols = [
        column for column, dtype in dtypes.items() if dtype in ("int", "bigint")
    ]
    df = reader.csv(
        path, schema=schema.ddl(dtypes | dict.fromkeys(integer_cols, "string"))
    )
    typed_df = df.withColumns(
        {column: _parse_integer(column, dtypes[column]) for column in integer_cols}
    )
    return typed_df.toDF(*renames.values())


def _with_row_number(df: DataFrame, output_col: str) -> DataFrame:
    """Add a zero-based row number ordered by file path and position, regardless of input splits."""
    split_id = F.format_string(
        "%s %020d", "_metadata.file_path", "_metadata.file_block_start"
    )
    index_cols = {"_split": split_id, "_row": F.monotonically_increasing_id()}
    indexed_df = materialize(df.withColumns(index_cols), "csv-rows")
    split_sizes = indexed_df.groupBy("_split").agg(
        F.min("_row").alias("_first"), F.count("*").alias("_n")
    )
    split_offsets = with_running_weight(
        materialize(split_sizes, "csv-splits"), [], "_split", F.col("_n")
    )
    row_number = F.col("weight_before") + F.col("_row") - F.col("_first")
    joined_df = lookup_join(
        indexed_df, materialize(split_offsets, "csv-starts"), "_split", spread_by="_row"
    )
    return select_columns(
        joined_df.withColumn(output_col, row_number), [output_col, *df.columns]
    )


def _parse_integer(name: str, dtype: str) -> Column:
    """Parse an integer column, accepting 6037.0 as written by tools without nullable integers."""
    text = F.col(quoted(name))
    parsed = parse_as(F.regexp_replace(text, r"\.0*\z", ""), dtype)
    parse_error = F.raise_error(
        F.concat(F.lit(f"{name} holds no whole number: "), text)
    )
    return F.when(text.isNotNull(), F.coalesce(parsed, parse_error))
