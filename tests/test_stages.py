from __future__ import annotations

import logging
from itertools import combinations_with_replacement

import numpy as np
import pytest
from pyspark.ml import Pipeline
from parcelcast.ml.encode import DummyEncoder, EqualWidthBinner, LabelEncoder
from parcelcast.ml.impute import Imputer, Standardizer
from parcelcast.operators.columns import MissingColumnError
from parcelcast.plans import datasets, encoding, measures
from parcelcast.schema import MEASURES
from parcelcast.session import create_lookup_df
from parcelcast.sources.tables import Tables
from tests.support import to_pandas, read_labelled_sales, read_table, tuples


@pytest.fixture
def gappy(spark):
    data = [(1, 1.0, "b"), (2, 2.0, None), (3, 3.0, "a"), (4, 4.0, "a"), (5, None, "c")]
    return create_lookup_df(spark, data, "id int, x double, text string")


def fit_transform(stage, df):
    model = stage.fit(df)
    return [
        tuple(row)
        for row in model.transform(df).orderBy("id")[model.output_cols].collect()
    ]


def standardize(values, train):
    imputed = train.fillna(train.mean())
    stds = imputed.std(ddof=0).where(train.nunique() > 1, 1.0)
    means = train.mean().where(train.nunique() > 1, train.min())
    return ((values - means) / stds).fillna(0.0).to_numpy()


def reference_pca(x):
    variances, vectors = np.linalg.eigh(np.cov(x.T))
    vectors = vectors.T[::-1][:10]
    signs = np.sign([vector[np.abs(vector).argmax()] for vector in vectors])
    return vectors * signs[:, None], (variances / variances.sum())[::-1][:10]


@pytest.mark.parametrize(
    ("strategy", "value"), [("mean", 2.5), ("median", 2.5), ("mode", 1.0)]
)
def test_imputer_fill_values(gappy, strategy, value):
    assert fit_transform(Imputer(input_cols=["x"], strategy=strategy), gappy)[-1] == (
        value,
    )


def test_label_encoder_maps_unseen_category_to_null(spark, gappy):
    model = LabelEncoder(input_cols=["text"]).fit(gappy.where("id < 4"))
    encoded_df = model.transform(gappy).orderBy("id")
    assert [row.text for row in encoded_df.collect()] == [2, 0, 1, 1, None]


def test_constant_and_all_null_columns_have_no_bin_edges(gappy):
    binner = EqualWidthBinner(value_col="x")
    for condition, expected_bins in [
        ("id = 1", [0, 0, 0, 0, None]),
        ("id = 5", [None] * 5),
    ]:
        binned_df = binner.fit(gappy.where(condition)).transform(gappy).orderBy("id")
        assert [row.bin for row in binned_df.collect()] == expected_bins


def test_dummy_encoder_enforces_max_levels(gappy):
    encoder = DummyEncoder(input_cols=["text"])
    assert fit_transform(encoder, gappy) == [
        (0, 1, 0),
        (0, 0, 0),
        (1, 0, 0),
        (1, 0, 0),
        (0, 0, 1),
    ]
    with pytest.raises(ValueError, match="more than 2 levels"):
        encoder.with_settings(max_levels=2).fit(gappy)


def test_dummy_encoder_is_case_sensitive(spark):
    df = create_lookup_df(spark, [(1, "Y"), (2, "y")], "id int, flag string")
    assert fit_transform(DummyEncoder(input_cols=["flag"]), df) == [(1, 0), (0, 1)]


def test_one_hot_vectors_and_strict_mode(spark, odd):
    vector = (
        encoding.one_hot_vectors(spark, odd).where("parcelid = -3").first().features
    )
    assert list(vector) == [0, 1, 0, 0, 0] + [0] * 5 + [1, 0, 0, 0, 0]
    with pytest.raises(Exception, match="has a code without an indicator"):
        encoding.one_hot_fixed(spark, odd, strict=True).collect()


def test_shared_mapping_encodes_all_inputs(spark, odd):
    model, encoded_dfs = encoding.encode_with_shared_mapping(Tables(spark, odd))
    mapping_df = model.book.where("column_name = 'propertyzoningdesc'")
    for name, df in encoded_dfs.items():
        counts_df = mapping_df.select("code", f"n_{name}").where(f"n_{name} > 0")
        assert tuples(df.groupBy("propertyzoningdesc").count()) == tuples(counts_df)


def test_stages_work_in_spark_ml_pipeline(gappy):
    stages = [Imputer(input_cols=["x"]), Standardizer(input_cols=["x"])]
    scaled = to_pandas(Pipeline(stages=stages).fit(gappy).transform(gappy), "id")
    assert list(scaled.x) == [-1.5, -0.5, 0.5, 1.5, 0.0]


def test_pca_components_and_projections_match_numpy(spark, odd):
    train = read_labelled_sales(odd, 2016)[list(MEASURES)]
    components, variance_ratios = reference_pca(standardize(train, train))
    actual = to_pandas(measures.principal_components(spark, odd))
    loadings = actual.pivot(index="component", columns="column_name", values="loading")
    np.testing.assert_allclose(loadings[list(MEASURES)], components, atol=1e-9)
    np.testing.assert_allclose(
        actual.groupby("component").variance_share.first(), variance_ratios, atol=1e-9
    )

    parcels = (
        read_table(odd, "properties_2017")
        .sort_by("parcelid")
        .select(MEASURES)
        .to_pandas()
    )
    projected = to_pandas(measures.principal_projection(spark, odd), "parcelid").iloc[
        :, 1:
    ]
    np.testing.assert_allclose(
        projected, standardize(parcels, train) @ components.T, atol=1e-8
    )


def test_feature_union_scores_match_numpy(spark, odd):
    sales = read_labelled_sales(odd, 2016)
    x = standardize(sales[list(MEASURES)], sales[list(MEASURES)])
    projected = x @ reference_pca(x)[0].T
    products = [a * b for a, b in combinations_with_replacement(x.T, 2)]
    features = np.array(
        [np.ones(len(x)), *x.T, *products, *projected.T[:5], *projected.T]
    )
    r = np.array(
        [
            np.corrcoef(f, sales.logerror)[0, 1] if np.ptp(f) else np.nan
            for f in features
        ]
    )
    f_scores = (len(x) - 2) * r**2 / (1 - r**2)
    selected_indices = np.sort(np.argsort(-f_scores.round(8), kind="stable")[:25])

    actual = to_pandas(measures.feature_union_select(spark, odd), "feature_no")
    assert list(actual.branch) == ["poly"] * 91 + ["pca5"] * 5 + ["pca10"] * 10
    np.testing.assert_allclose(actual.f_score, f_scores, atol=1e-8)
    assert list(actual.index[actual.selected]) == list(selected_indices)
    vector_rows = (
        measures.selected_union_vectors(spark, odd).orderBy("txn_id").collect()
    )
    np.testing.assert_allclose(
        [row.features for row in vector_rows], features[selected_indices].T, atol=1e-8
    )


def test_anova_selection_keeps_only_selected_features(spark, small):
    scores = to_pandas(measures.select_k_best(spark, small, score="anova_f"), "place")
    assert scores.anova_f.dropna().is_monotonic_decreasing
    selected_df = measures.selected_measures(spark, small, score="anova_f")
    assert set(selected_df.columns) == {
        "txn_id",
        "logerror",
        *scores.column_name[scores.selected],
    }


def test_training_vectors_match_feature_columns(spark, small):
    expected = to_pandas(datasets.prepare_median_filled(spark, small), "txn_id")
    vectors_df = datasets.prepare_median_filled(spark, small, as_vectors=True).orderBy(
        "txn_id"
    )
    np.testing.assert_array_equal(
        [row.features for row in vectors_df.collect()], expected.iloc[:, 2:]
    )


def test_sentinel_features_match_between_parcels_and_sales(spark, small):
    sales_df = Tables(spark, small).sales(2016).select("txn_id", "parcelid")
    parcels_df = datasets.prepare_sentinel_parcels(spark, small)
    matched_df = datasets.prepare_sentinel_encoded(spark, small).dropna(subset="fips")
    sold_parcels_df = matched_df.join(sales_df, "txn_id")
    assert sold_parcels_df.count() > 300
    assert sold_parcels_df.select(parcels_df.columns).subtract(parcels_df).isEmpty()
