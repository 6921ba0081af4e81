"""End-to-end job tests, evaluated on held-out sales.

To keep the suite fast, boosted models use fewer trees with a higher learning rate, and parameter
grids are smaller. The error thresholds are the same ones the full settings must meet.
"""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F
from parcelcast.jobs.common import PRESETS, build_boosted_model, write_submission
from parcelcast.plans.datasets import prepare_sentinel_encoded
from parcelcast.schema import MEASURES, PERIOD_COLUMNS
from parcelcast.sources.tables import Tables
from tests.support import to_pandas, read_labelled_sales, read_forecast, read_table

SHORT_TRAINING_PARAMS = {"rounds": 12, "rate": 0.25}
MINIMAL_TRAINING_PARAMS = {"rounds": 2, "rate": 0.5, "depth": 3, "leaf_size": 20}


@pytest.fixture
def tables(spark, medium):
    return Tables(spark, medium)


@pytest.fixture(scope="module")
def relative_error(medium):
    train_mean = read_labelled_sales(medium, 2016).logerror.mean()

    def compute_relative_mae(sales, column="prediction"):
        assert sales[column].notna().all()
        return (sales.logerror - sales[column]).abs().mean() / (
            sales.logerror - train_mean
        ).abs().mean()

    return compute_relative_mae


def join_2017_sales(forecast, data_dir):
    return read_labelled_sales(data_dir, 2017)[["parcelid", "logerror"]].merge(
        forecast, on="parcelid"
    )


def read_and_validate_forecast(result, data_dir, decimals):
    forecast = to_pandas(result.table, "parcelid")
    predictions = forecast[list(PERIOD_COLUMNS)]
    expected_ids = read_table(data_dir, "scoring_template")["parcel_id"].to_pylist()
    assert list(forecast.parcelid) == sorted(expected_ids)
    assert predictions.notna().all().all() and predictions.equals(
        predictions.round(decimals)
    )
    np.testing.assert_array_equal(
        read_forecast(result.paths["forecast_csv"]), forecast.iloc[:, :7]
    )
    return forecast


def with_modified_labels(tables, data_dir, condition, year=2016, offset=0.01):
    label = F.when(condition, F.col("logerror") + offset).otherwise(F.col("logerror"))
    sales_df = tables.sales(year).withColumn("logerror", label)
    return Tables(tables.spark, data_dir, {f"transactions_{year}": sales_df})


@pytest.mark.parametrize(
    ("preset", "rounds", "rate", "depth", "row_share"),
    [
        ("binned", 430, 0.0021, 9, 0.85),
        ("depth5", 500, 0.037, 5, 0.8),
        ("depth6", 300, 0.033, 6, 0.8),
        ("two_year", 2930, 0.0025, 5, 0.95),
        ("early_stopped", 2857, 0.007, 7, 0.6),
        ("standard", 100, 0.1, 4, 1.0),
    ],
)
def test_preset_params_are_passed_to_estimator(
    spark, small, preset, rounds, rate, depth, row_share
):
    tables = Tables(spark, small)
    booster = build_boosted_model(preset, {"rounds": 1}, input_cols=MEASURES)
    model = booster.fit(tables.with_attributes(tables.sales(2016), 2016, MEASURES))
    [tree] = model.ensemble
    assert (PRESETS[preset]["rounds"], model["weight"]) == (rounds, rate)
    assert tree.depth() <= booster.depth_in_effect == depth
    assert booster["row_share"] == row_share


def test_write_submission_rejects_missing_rows_or_columns(tables, tmp_path):
    template_df = tables.read("scoring_template").withColumnRenamed(
        "parcel_id", "parcelid"
    )
    for forecast_df in (template_df.limit(5), template_df.drop("m201610")):
        with pytest.raises(ValueError, match="does not fill the template"):
            write_submission(tables, forecast_df, str(tmp_path), 4)
    assert not list(tmp_path.iterdir())
