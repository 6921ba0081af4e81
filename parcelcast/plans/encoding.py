"""Label encoding and one-hot encoding of categorical attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelcast.features.steps import TAX_BIN, tax_bin_indicators, tax_binner
from parcelcast.ml.encode import (
    EqualWidthBinnerModel,
    LabelEncoderModel,
    FixedOneHotEncoder,
    LabelEncoder,
)
from parcelcast.ml.vectors import assemble
from parcelcast.operators.columns import union_by_name
from parcelcast.schema import CATEGORICAL_ATTRIBUTES, PARCEL_ID, TAX_VALUE, YEARS
from parcelcast.sources.tables import Tables

SMALL_TYPE_CODES = ("pooltypeid10", "airconditioningtypeid", "buildingclasstypeid")


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the 2016 snapshot's categorical attributes, assigning codes in sorted order."""
    parcels = Tables(spark, data_dir).snapshot(2016, CATEGORICAL_ATTRIBUTES)
    return (
        LabelEncoder(input_cols=CATEGORICAL_ATTRIBUTES).fit(parcels).transform(parcels)
    )


def label_encoding_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mappings used by :func:`label_encode`: each category's code and parcel count."""
    parcels = Tables(spark, data_dir).snapshot(2016, CATEGORICAL_ATTRIBUTES)
    return LabelEncoder(input_cols=CATEGORICAL_ATTRIBUTES).fit(parcels).book


def encode_with_shared_mapping(
    tables: Tables,
) -> tuple[LabelEncoderModel, dict[str, DataFrame]]:
    """Fit one label encoder on all sales and both years' scoring parcels.

    Return the fitted encoder and the three encoded datasets.
    """
    columns = CATEGORICAL_ATTRIBUTES
    inputs = {
        "train": union_by_name(
            tables.with_attributes(tables.sales(year), year, columns) for year in YEARS
        ),
        **{
            f"score_{year}": tables.wanted_with_attributes(year, columns)
            for year in YEARS
        },
    }
    encoder = LabelEncoder(input_cols=columns, null_text="nan").fit_shared(inputs)
    return encoder, {name: encoder.transform(df) for name, df in inputs.items()}


def label_encode_shared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label mapping shared by training and scoring, with category counts per input."""
    encoder, _ = encode_with_shared_mapping(Tables(spark, data_dir))
    return encoder.book


def fit_tax_bins(tables: Tables) -> EqualWidthBinnerModel:
    """Fit tax bins on the parcels sold in 2016. ``model["edges"]`` holds the bin edges."""
    sold_ids = tables.sales(2016).select(PARCEL_ID).distinct()
    return tax_binner().fit(
        tables.snapshot(2016, [TAX_VALUE]).join(sold_ids, PARCEL_ID, "left_semi")
    )


def tax_bin_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tax bin and its one-hot encoding for each parcel in the 2017 snapshot."""
    tables = Tables(spark, data_dir)
    encoder = tax_bin_indicators()
    binned = fit_tax_bins(tables).transform(tables.snapshot(2017, [TAX_VALUE]))
    return encoder.transform(binned).select(PARCEL_ID, TAX_BIN, *encoder.output_cols)


def one_hot_fixed(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """One-hot encode each low-cardinality type code into five columns and count out-of-range codes.

    If ``strict`` is set, an out-of-range code fails the job.
    """
    encoder = FixedOneHotEncoder(input_cols=SMALL_TYPE_CODES, strict=strict)
    encoded = encoder.transform(
        Tables(spark, data_dir).snapshot(2016, SMALL_TYPE_CODES)
    )
    return encoded.select(
        PARCEL_ID, *encoder.output_cols, encoder.misfits().alias("n_out_of_range")
    )


def one_hot_vectors(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Assemble the indicator columns from :func:`one_hot_fixed` into one vector per parcel."""
    encoded = one_hot_fixed(spark, data_dir, strict=strict).drop("n_out_of_range")
    return assemble(encoded, encoded.columns[1:], keep=[PARCEL_ID])
