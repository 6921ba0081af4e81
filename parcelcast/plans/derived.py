"""Row-level derived features."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.features.steps import (
    ALL_STEPS,
    AREA_TAX_INPUTS,
    AREA_TAX_RATIOS,
    DATE_PARTS,
    TAX_BIN,
    area_tax_step,
    fit_feature_chain,
)
from parcelcast.functions.dates import (
    date_parts,
    month_flag,
    month_index,
    sale_date,
    seasonal_features,
)
from parcelcast.ml.expand import PolynomialTerms
from parcelcast.ml.pipeline import FeaturePipeline, FunctionStage
from parcelcast.operators.apply import apply_to_values
from parcelcast.operators.columns import (
    fill_constant,
    log_columns,
    multiply_columns,
    select_columns,
)
from parcelcast.schema import (
    DATE,
    FORECAST_MONTHS,
    PARCEL_ID,
    SALE_ID,
    TAX_COLUMNS,
    TAX_VALUE,
)
from parcelcast.sources.tables import Tables

AREA_TAX_COLUMNS = (*AREA_TAX_RATIOS, TAX_BIN, TAX_VALUE)


def area_tax_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area ratios, tax ratio, tax bin and log features for the 2017 snapshot."""
    parcels = Tables(spark, data_dir).snapshot(2017, AREA_TAX_INPUTS)
    return (
        area_tax_step()
        .fit(parcels)
        .transform(parcels)
        .select(PARCEL_ID, *AREA_TAX_COLUMNS)
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sale's date parts, month index, seasonal features and forecast-month flag."""
    date_col = F.col("sale_date")
    parts = date_parts(date_col)
    features = {
        **{
            name: parts[name]
            for name in ("trans_year", "trans_month", "trans_day", "trans_qtr")
        },
        "month_index": month_index(date_col),
        **seasonal_features(date_col),
        "month_flag": month_flag(date_col),
    }
    sales = Tables(spark, data_dir).all_sales()
    return sales.select(
        "source_year", SALE_ID, sale_date().alias("sale_date")
    ).withColumns(features)


def feature_chain(
    spark: SparkSession, data_dir: str, *, steps: Sequence[str] = ALL_STEPS
) -> DataFrame:
    """Derive features for the 2016 sales by applying the named steps in order."""
    tables = Tables(spark, data_dir)
    sales = tables.stored_with_attributes(
        tables.sales(2016), 2016, [*AREA_TAX_INPUTS, "yearbuilt"]
    )
    derived = fit_feature_chain(sales, steps).transform(sales)
    output_cols = (*DATE_PARTS, *AREA_TAX_COLUMNS, "sold_after_build")
    return derived.select(
        SALE_ID, *(name for name in output_cols if name in derived.columns)
    )


def custom_stage_chain(
    spark: SparkSession, data_dir: str, *, factor: float = 2.0, shift: float = 2.0
) -> DataFrame:
    """Compute ln(factor * value + shift) for the tax columns by chaining three function stages."""
    parcels = Tables(spark, data_dir).snapshot(2017)
    pipeline = FeaturePipeline(
        [
            ("pick", FunctionStage(select_columns, columns=[PARCEL_ID, *TAX_COLUMNS])),
            ("multiply", FunctionStage(multiply_columns, factor=factor)),
            ("log", FunctionStage(log_columns, shift=shift)),
        ],
        input_cols=TAX_COLUMNS,
    )
    return pipeline.fit(parcels).transform(parcels)


def apply_scalar_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sale's date ordinal and forecast-month flag with scalar Python functions."""

    # Nested functions are pickled by value, so executors do not need this package installed.
    def parse_iso_date(text: str | None) -> date | None:
        if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            return None
        try:
            return date.fromisoformat(text)
        except ValueError:
            return None

    def to_day_ordinal(text: str | None) -> int | None:
        return parsed.toordinal() if (parsed := parse_iso_date(text)) else None

    def in_forecast_months(text: str | None) -> int:
        return (
            int(parsed.month in FORECAST_MONTHS)
            if (parsed := parse_iso_date(text))
            else 0
        )

    sales = (
        Tables(spark, data_dir).sales(2017).select(SALE_ID, F.col(DATE).cast("string"))
    )
    sales = apply_to_values(sales, DATE, to_day_ordinal, "int", "day_ordinal")
    return apply_to_values(sales, DATE, in_forecast_months, "int", "month_flag").drop(
        DATE
    )


def polynomial_features(
    spark: SparkSession, data_dir: str, *, columns: Sequence[str] = TAX_COLUMNS
) -> DataFrame:
    """Generate polynomial terms up to degree 2, with inputs renamed x1..xN and nulls set to 0."""
    names = [f"x{i}" for i in range(1, len(columns) + 1)]
    parcels = Tables(spark, data_dir).snapshot(2016, columns).toDF(PARCEL_ID, *names)
    terms = PolynomialTerms(input_cols=names)
    return terms.transform(fill_constant(parcels, names, 0)).select(
        PARCEL_ID, *terms.output_cols
    )
