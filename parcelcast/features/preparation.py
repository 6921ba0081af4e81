"""Preprocessing pipelines that turn joined sales into model inputs.

Each pipeline is fit once on training data and reused for scoring, so imputed values, encodings
and bins are consistent between the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcast.features.steps import area_tax_step
from parcelcast.functions.dates import sale_date
from parcelcast.functions.flags import lenient_flag, strict_flag
from parcelcast.ml.encode import LabelEncoderModel, LabelEncoder
from parcelcast.ml.expand import PolynomialTerms, PrincipalComponents
from parcelcast.ml.impute import Imputer
from parcelcast.ml.pipeline import (
    FeaturePipeline,
    FeaturePipelineModel,
    FeatureUnion,
    FunctionStage,
)
from parcelcast.operators.columns import (
    columns_with_role,
    fill_constant,
    float32_columns,
    map_columns,
    numeric_columns,
)
from parcelcast.operators.joins import lookup_join
from parcelcast.schema import (
    ATTRIBUTES,
    DOUBLE_ATTRIBUTES,
    FLAGS,
    LABEL,
    MEASURES,
    NUMERIC_ATTRIBUTES,
    PARCEL_ID,
    SALE_ID,
    TEXT_CODES,
)
from parcelcast.sources.tables import Tables

SENTINEL = -1
CALENDAR_INPUTS = (
    "transactiondate_quarter",
    "transactiondate_year",
    "transactiondate_month",
)
BINNED_EXCLUDED_ATTRIBUTES = ("fireplacecnt", "fireplaceflag", *TEXT_CODES)
BINNED_ATTRIBUTES = tuple(
    name for name in ATTRIBUTES if name not in BINNED_EXCLUDED_ATTRIBUTES
)


def with_match_flag(tables: Tables, sales: DataFrame) -> DataFrame:
    """Join sales to 2016 parcel attributes, setting ``matched`` where the parcel is found."""
    parcels = tables.snapshot(2016, ATTRIBUTES).withColumn("matched", F.lit(True))
    return lookup_join(sales, parcels, PARCEL_ID).fillna(False, "matched")


def with_linear_inputs(tables: Tables, sales: DataFrame) -> DataFrame:
    """Join sales to the numeric 2016 parcel attributes used by the linear model."""
    return tables.with_attributes(
        sales, 2016, get_numeric_attributes(tables.snapshot(2016))
    )


def get_labelled_measures(tables: Tables, year: int = 2016) -> DataFrame:
    """Return a year's labelled sales joined to the same year's parcel measures."""
    sales = tables.with_attributes(tables.labelled_sales(year), year, MEASURES)
    return sales.select(SALE_ID, LABEL, *MEASURES)


def get_attributes_by_role(snapshot: DataFrame, *roles: str) -> list[str]:
    """Return the snapshot's attribute columns with any of ``roles``, excluding text codes."""
    candidates = [
        name for name in snapshot.columns if name not in (PARCEL_ID, *TEXT_CODES)
    ]
    return columns_with_role(candidates, *roles)


def flags_as_numbers(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Encode flag columns as 1 for boolean true and 0 otherwise."""
    return map_columns(rows, columns, lambda flag: strict_flag(flag).cast("int"))


def fill_missing_with_zero(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Treat missing values as absent: fill numeric columns with 0 and flags with false."""
    numeric_cols = [name for name in numeric_columns(rows) if name in columns]
    flag_cols = [name for name in columns if name not in numeric_cols]
    return map_columns(fill_constant(rows, numeric_cols, 0), flag_cols, lenient_flag)


def add_calendar_inputs(rows: DataFrame) -> DataFrame:
    """Add the quarter, year and month of the sale."""
    calendar_cols = (extract(sale_date()) for extract in (F.quarter, F.year, F.month))
    return rows.withColumns(dict(zip(CALENDAR_INPUTS, calendar_cols, strict=True)))


def get_numeric_attributes(snapshot: DataFrame) -> list[str]:
    """Return the snapshot's numeric attribute columns."""
    return numeric_columns(snapshot, exclude=[PARCEL_ID])


def build_linear_pipeline(snapshot: DataFrame) -> FeaturePipeline:
    """Build a pipeline of all numeric attributes and calendar features, imputed with -1."""
    return FeaturePipeline(
        [
            ("calendar", FunctionStage(add_calendar_inputs, adds=CALENDAR_INPUTS)),
            ("fill", FunctionStage(fill_constant, value=SENTINEL)),
        ],
        input_cols=get_numeric_attributes(snapshot),
    )


def build_median_pipeline(include_derived: bool = True) -> FeaturePipeline:
    """Build a pipeline of median-imputed float32 features for the binned boosted model.

    After fitting, ``output_cols`` lists the features and ``stages["fill"]`` holds the training
    medians. With ``include_derived``, ``stages["derive"].stages["bin"]`` holds the bin edges of
    the derived area and tax features.
    """

    def filter_cols(columns: Sequence[str]) -> list[str]:
        return [name for name in columns if name not in BINNED_EXCLUDED_ATTRIBUTES]

    return FeaturePipeline(
        [
            (
                "narrow_inputs",
                FunctionStage(float32_columns, columns=filter_cols(DOUBLE_ATTRIBUTES)),
            ),
            ("fill", Imputer(strategy="median")),
            (
                "flags",
                FunctionStage(
                    flags_as_numbers,
                    columns=filter_cols(FLAGS),
                    adds=filter_cols(FLAGS),
                ),
            ),
            *_build_derived_feature_steps(include_derived),
            ("narrow_features", FunctionStage(float32_columns)),
        ],
        input_cols=filter_cols(NUMERIC_ATTRIBUTES),
    )


def build_sentinel_imputer() -> FunctionStage:
    """Build a stage that fills missing numeric attributes with -1."""
    return FunctionStage(fill_constant, columns=NUMERIC_ATTRIBUTES, value=SENTINEL)


def fit_snapshot_encoder(snapshot: DataFrame) -> LabelEncoderModel:
    """Fit a label encoder on the full snapshot's flags and text codes, for use in any pipeline."""
    return (
        LabelEncoder(input_cols=ATTRIBUTES).fit(snapshot).with_settings(input_cols=None)
    )


def fit_sentinel_pipeline(
    snapshot: DataFrame, sales: DataFrame, include_derived: bool = True
) -> FeaturePipelineModel:
    """Fit sentinel (-1) imputation and label encoding for the depth-limited boosted models.

    The encoder is fit on the full snapshot, and the tax bins on sold parcels only.
    """
    sold_parcels = snapshot.join(
        sales.select(PARCEL_ID).distinct(), PARCEL_ID, "left_semi"
    )
    stages = [
        ("fill", build_sentinel_imputer()),
        *_build_derived_feature_steps(include_derived),
        ("codes", fit_snapshot_encoder(snapshot)),
    ]
    return FeaturePipeline(stages, input_cols=ATTRIBUTES).fit(sold_parcels)


def prepare_sentinel_training_data(
    tables: Tables, sales: DataFrame, pipeline: FeaturePipelineModel
) -> DataFrame:
    """Apply the fitted pipeline to sales, leaving all features null for unmatched parcels."""
    exprs = (f"if(matched, {name}, NULL) AS {name}" for name in pipeline.output_cols)
    return pipeline.transform(with_match_flag(tables, sales)).selectExpr(
        SALE_ID, LABEL, *exprs
    )


def build_feature_expansion(component_counts: Sequence[int] = (5, 10)) -> FeatureUnion:
    """Build a union of polynomial terms up to degree two and the top principal components."""
    pca_stages = [
        (f"pca{n}", PrincipalComponents(components=n)) for n in component_counts
    ]
    return FeatureUnion([("poly", PolynomialTerms()), *pca_stages])


def _build_derived_feature_steps(enabled: bool) -> list[tuple[str, FeaturePipeline]]:
    return [("derive", area_tax_step())] if enabled else []
