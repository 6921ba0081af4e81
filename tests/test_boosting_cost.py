"""Tests for the resource usage and correctness of gradient boosting."""

from __future__ import annotations

import gc
import random
import socket
import uuid
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from parcelcast.jobs.common import build_boosted_model
from parcelcast.ml import ensemble, packed
from parcelcast.ml.pipeline import FeatureUnion
from parcelcast.ml.trees import residuals
from parcelcast.ml.trees.histograms import accumulate_histograms, compute_row_stats
from parcelcast.ml.trees.nodes import NODE, find_leaves
from tests.test_trees import reference_boosting_predictions, collect_predictions

FEATURES = list("abcdef")
# Job budget for persisting, sampling, repartitioning and packing the rows, plus the first checkpoint.
SETUP_JOBS = 15
STUMP_PARAMS = {"rounds": 6, "depth": 1, "leaf_size": 5, "tasks": 2}


@pytest.fixture(scope="module")
def data():
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        rng.integers(0, 9, (3000, 6)) * 1.0, columns=FEATURES
    ).reset_index()
    return pdf.assign(logerror=pdf.a * pdf.b + pdf.c + rng.normal(0, 5, 3000))


@pytest.fixture(scope="module")
def rows(spark, data):
    return spark.createDataFrame(data)


@pytest.fixture
def passes(monkeypatch):
    """Return a list that records one entry per pass over the training data during boosting."""
    calls, original_summed = [], ensemble.summed
    monkeypatch.setattr(
        ensemble, "summed", lambda parts: calls.append(None) or original_summed(parts)
    )
    return calls


@contextmanager
def spark_jobs(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs run in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def test_single_partition_blend_avoids_per_round_jobs(spark, rows):
    models = [
        (name, build_boosted_model(name, {"rounds": 20}))
        for name in ("binned", "depth5", "depth6")
    ]
    with spark_jobs(spark) as job_ids:
        FeatureUnion(models, input_cols=FEATURES).fit(rows)
    assert len(job_ids) <= 3 * SETUP_JOBS


def test_boosting_matches_reference_after_many_rounds(spark, data, rows):
    booster = build_boosted_model(
        "depth6", {"depth": 1, "row_share": 1.0}, input_cols=["a", "b"]
    )
    with spark_jobs(spark) as job_ids:
        model = booster.fit(rows)
    np.testing.assert_allclose(
        collect_predictions(model, rows),
        reference_boosting_predictions(data, 300, 0.033, 1)[-1],
    )
    assert len(job_ids) <= SETUP_JOBS + 2 * 300 / booster["checkpoint_rounds"]


def test_leaves_too_small_to_split_need_no_extra_pass(spark, rows):
    settings = {"rounds": 8, "leaf_size": 900, "tasks": 2}
    with spark_jobs(spark) as job_ids:
        model = build_boosted_model("binned", settings, input_cols=FEATURES).fit(rows)
    assert {tree.depth() for tree in model.ensemble} == {1}
    assert len(job_ids) <= SETUP_JOBS + 8


def test_batched_scoring_is_consistent_across_input_sizes(spark, rows):
    with spark_jobs(spark) as job_ids:
        model = build_boosted_model(
            "early_stopped", {"rounds": 20}, input_cols=FEATURES
        ).fit(rows)
    repeated_df = rows.crossJoin(spark.range(25)).coalesce(1)
    assert list(collect_predictions(model, repeated_df)) == list(
        np.repeat(collect_predictions(model, rows), 25)
    )
    assert len(job_ids) <= SETUP_JOBS


def test_error_curve_is_computed_in_one_pass(spark, data, rows):
    model = build_boosted_model("two_year", {"rounds": 40}, input_cols=FEATURES).fit(
        rows
    )
    with spark_jobs(spark) as job_ids:
        curve = model.error_curve(rows)
    midpoint_predictions = collect_predictions(model.with_settings(rounds=20), rows)
    assert curve[20] == pytest.approx(
        (data.logerror - midpoint_predictions).abs().mean()
    )
    assert len(job_ids) <= 2


@pytest.mark.parametrize(("tasks", "factor"), [(1, 0), (1, 3), (2, 2)])
def test_fit_and_refit_matches_sequential_fits(rows, tasks, factor):
    is_validation = F.col("index") >= 300
    flagged_df = rows.withColumns(
        {
            "late": is_validation,
            "logerror": F.when(is_validation, 20).otherwise(rows.logerror),
        }
    )
    settings = {
        "rounds": 12,
        "depth": 1,
        "tasks": tasks,
        "checkpoint_rounds": 2,
        "patience": None,
    }
    base_booster = build_boosted_model("early_stopped", settings, input_cols=FEATURES)
    booster = base_booster.with_settings(validation_col="late", patience=5)
    stopped_model, refitted_model = booster.fit_and_refit(
        flagged_df, rows, lambda best_rounds: best_rounds * factor
    )
    assert stopped_model["rounds"] == booster.fit(flagged_df)["rounds"] < 12
    sequential_model = base_booster.with_settings(
        rounds=stopped_model["rounds"] * factor
    ).fit(rows)
    assert list(collect_predictions(refitted_model, rows)) == list(
        collect_predictions(sequential_model, rows)
    )


@pytest.mark.parametrize("n_leaves", [129, 256, 257, 512])
def test_find_leaves_uses_columnar_access_up_to_512_leaves(n_leaves):
    class ColumnOnlyArray(np.ndarray):
        def __getitem__(self, feature):
            assert isinstance(feature, int)
            return np.asarray(self)[feature]

    rng = np.random.default_rng(1)
    nodes = np.zeros(2 * n_leaves - 1, NODE)
    leaves = [0]
    for left in range(1, len(nodes), 2):
        nodes[leaves.pop(rng.integers(len(leaves)))] = rng.integers(40), 4, left, 0
        leaves += [left, left + 1]
    bins = rng.integers(0, 10, (40, 2000), np.uint8)
    expected = []
    for row in bins.T:
        node = 0
        while left := nodes["left"][node]:
            node = left + (row[nodes["feature"][node]] > 4)
        expected.append(node)
    assert find_leaves(nodes, bins.view(ColumnOnlyArray)).tolist() == expected


@pytest.mark.parametrize(
    ("widths", "n_places", "n_additions"),
    [
        ([100] * 4, 1, 2),
        ([100, 1, 7, 100, 2, 3], 16, 2),
        ([256, 256, 255], 1, 2),
        ([300, 9], 3, 1),
    ],
)
def test_histograms_accumulate_multiple_features_per_scatter_add(
    widths, n_places, n_additions
):
    ufunc_calls = []

    class UfuncSpyArray(np.ndarray):
        def __array_ufunc__(self, ufunc, method, *inputs):
            ufunc_calls.append(method)
            return getattr(ufunc, method)(*map(np.asarray, inputs))

    rng = np.random.default_rng(2)
    n_rows = 300_000
    offsets = np.cumsum([0, *widths])
    bins = np.array([rng.integers(width, size=n_rows) for width in widths])
    node_indices = rng.integers(n_places, size=n_rows)
    row_stats = compute_row_stats(rng.normal(size=n_rows), 1e-6)
    histograms, expected = np.ones((2, n_places, offsets[-1]), complex)
    for offset, column in zip(offsets, bins):
        np.add.at(expected, (node_indices, offset + column), row_stats)
    downcast_bins = bins.astype(np.min_scalar_type(bins.max()))
    accumulate_histograms(
        histograms, offsets, node_indices, downcast_bins, row_stats.view(UfuncSpyArray)
    )
    np.testing.assert_array_equal(histograms, expected)
    assert ufunc_calls == ["at"] * n_additions


def test_single_partition_fit_applies_each_tree_once(rows, monkeypatch):
    call_count = rows.sparkSession.sparkContext.accumulator(0)
    original_values_of = residuals.values_of

    def spy_values_of(*args):
        call_count.add(1)
        return original_values_of(*args)

    monkeypatch.setattr(residuals, "values_of", spy_values_of)
    model = build_boosted_model("two_year", {"rounds": 25}, input_cols=FEATURES).fit(
        rows
    )
    assert call_count.value == len(model.ensemble) == 25
