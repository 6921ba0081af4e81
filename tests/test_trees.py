from __future__ import annotations

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from parcelcast.ml.forest import RandomForest, bin_edges
from tests.support import to_pandas, physical_plan

FEATURES = ["a", "b"]


@pytest.fixture(scope="module")
def data():
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame(
        rng.integers(-4, 4, (600, 2)) * 1.0, columns=FEATURES
    ).reset_index()
    return pdf.assign(logerror=5 + (pdf.a > 0) + 0.2 * pdf.b + rng.normal(0, 0.3, 600))


@pytest.fixture(scope="module")
def rows(spark, data):
    return spark.createDataFrame(data)


def collect_predictions(model, df):
    return to_pandas(model.transform(df), "index").prediction.to_numpy()


def fit_reference_tree(x, residuals, depth, min_leaf_size=20):
    predictions = np.full(len(x), residuals.mean())
    splits = [column <= threshold for column in x.T for threshold in np.unique(column)]
    splits = [
        left for left in splits if min(left.sum(), (~left).sum()) >= min_leaf_size
    ]
    if depth and splits:
        losses = [
            sum(residuals[mask].var() * mask.sum() for mask in (left, ~left))
            for left in splits
        ]
        best_split = splits[np.argmin(losses)]
        for child_mask in (best_split, ~best_split):
            predictions[child_mask] = fit_reference_tree(
                x[child_mask], residuals[child_mask], depth - 1
            )
    return predictions


def reference_boosting_predictions(data, rounds, learning_rate, depth):
    """Return staged predictions: the initial mean, then the result of each boosting round."""
    x = data[FEATURES].to_numpy()
    y = data.logerror.to_numpy()
    predictions = [np.full(len(y), y.mean())]
    for _ in range(rounds):
        predictions.append(
            predictions[-1]
            + learning_rate * fit_reference_tree(x, y - predictions[-1], depth)
        )
    return np.array(predictions)


def test_forest_is_unpruned_and_scores_without_python_udfs(spark):
    df = spark.range(60).selectExpr(
        "id AS index", "double(id) AS a", "sin(id * 7) AS logerror"
    )
    model = RandomForest(input_cols=["a"], trees=1).fit(df)
    assert (
        np.isclose(collect_predictions(model, df), np.sin(np.arange(60) * 7)).mean()
        > 0.5
    )
    assert "Python" not in physical_plan(model.transform(df))


def test_frequent_value_occupies_single_bin():
    assert bin_edges(np.array([0.0] * 900 + [*range(1, 101)]), 5) == [
        0.5,
        25.5,
        50.5,
        75.5,
    ]
    assert bin_edges(np.array([3.0, 1.0, 3.0]), 5) == [2.0]
    assert bin_edges(np.ones(4), 5) == []


def test_fit_depends_on_seed_not_partitioning(rows):
    forest = RandomForest(input_cols=FEATURES, depth=3)
    baseline = list(collect_predictions(forest.fit(rows), rows))
    assert list(collect_predictions(forest.fit(rows.repartition(11)), rows)) == baseline
    assert (
        list(collect_predictions(forest.with_settings(seed=1).fit(rows), rows))
        != baseline
    )


def test_forest_separates_missing_from_observed_values(spark):
    df = spark.range(300).selectExpr(
        "id AS index",
        "CASE id % 3 WHEN 0 THEN double('nan') WHEN 1 THEN -double(id) END AS a",
        "double(id % 3 = 1) AS logerror",
    )
    model = RandomForest(input_cols=["a"], depth=2).fit(df)
    np.testing.assert_allclose(
        collect_predictions(model, df), [0, 1, 0] * 100, atol=1e-12
    )
