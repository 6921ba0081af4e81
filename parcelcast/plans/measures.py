"""Scaling, PCA and feature selection for the twelve measures, fitted on the 2016 sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelcast.features.preparation import (
    build_feature_expansion,
    get_labelled_measures,
)
from parcelcast.ml.expand import PrincipalComponents
from parcelcast.ml.impute import Imputer, Standardizer, StandardizerModel
from parcelcast.ml.pipeline import (
    SEPARATOR,
    FeaturePipeline,
    FeaturePipelineModel,
    fit_stages,
)
from parcelcast.ml.select import SelectKBest
from parcelcast.ml.stage import Stage
from parcelcast.ml.vectors import assemble
from parcelcast.schema import LABEL, MEASURES, PARCEL_ID, SALE_ID
from parcelcast.session import cached, create_lookup_df
from parcelcast.sources.tables import Tables


def fit_standardizer(tables: Tables) -> StandardizerModel:
    """Fit a standardizer that holds each measure's training mean and standard deviation."""
    return Standardizer(input_cols=MEASURES).fit(get_labelled_measures(tables))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the 2017 snapshot's measures to z-scores using the training statistics."""
    tables = Tables(spark, data_dir)
    return fit_standardizer(tables).transform(tables.snapshot(2017, MEASURES))


def fit_components(tables: Tables, components: int) -> FeaturePipelineModel:
    """Fit a pipeline that standardizes the measures and then applies PCA."""
    stages = [
        ("scale", Standardizer()),
        ("project", PrincipalComponents(components=components)),
    ]
    with cached(get_labelled_measures(tables)) as training:
        return FeaturePipeline(stages, input_cols=MEASURES).fit(training)


def principal_components(
    spark: SparkSession, data_dir: str, *, components: int = 10
) -> DataFrame:
    """Return the loading of each standardized measure on each leading principal component."""
    pca = fit_components(Tables(spark, data_dir), components).stages["project"]
    component_stats = zip(pca["loadings"], pca["variance_shares"], strict=True)
    return create_lookup_df(
        spark,
        [
            (component_no, name, loading, variance_ratio)
            for component_no, (loadings, variance_ratio) in enumerate(
                component_stats, start=1
            )
            for name, loading in zip(MEASURES, loadings, strict=True)
        ],
        "component int, column_name string, loading double, variance_share double",
    )


def principal_projection(
    spark: SparkSession, data_dir: str, *, components: int = 10
) -> DataFrame:
    """Project the 2017 snapshot's measures onto the principal components."""
    tables = Tables(spark, data_dir)
    model = fit_components(tables, components)
    return model.transform(tables.snapshot(2017, MEASURES)).select(
        PARCEL_ID, *model.output_cols
    )


def select_k_best(
    spark: SparkSession, data_dir: str, *, k: int = 5, score: str = "f_score"
) -> DataFrame:
    """Compute ``f_score`` and ``anova_f`` for each median-imputed measure and rank by ``score``."""
    with cached(get_labelled_measures(Tables(spark, data_dir))) as training:
        imputed = (
            Imputer(input_cols=MEASURES, strategy="median")
            .fit(training)
            .transform(training)
        )
        metrics = ("f_score", "anova_f", score)
        selectors = [
            SelectKBest(input_cols=MEASURES, k=k, score=metric) for metric in metrics
        ]
        regression, anova, ranker = fit_stages(
            [(selector, imputed) for selector in selectors]
        )
    return create_lookup_df(
        spark,
        [
            (name, regression["scores"][name], anova["scores"][name], rank, rank <= k)
            for rank, name in enumerate(ranker.ranking, start=1)
        ],
        "column_name string, f_score double, anova_f double, place int, selected boolean",
    )


def selected_measures(
    spark: SparkSession, data_dir: str, *, k: int = 5, score: str = "f_score"
) -> DataFrame:
    """Return the labelled sales with only the measures selected by :func:`select_k_best`."""
    stages = [
        ("impute", Imputer(strategy="median")),
        ("select", SelectKBest(k=k, score=score)),
    ]
    with cached(get_labelled_measures(Tables(spark, data_dir))) as training:
        return (
            FeaturePipeline(stages, input_cols=MEASURES)
            .fit(training)
            .transform(training)
        )


def fit_union_selection(
    training: DataFrame, feature_union: Stage, k: int
) -> FeaturePipelineModel:
    """Fit a pipeline that standardizes and expands the measures, then selects the top ``k``."""
    stages = [
        ("scale", Standardizer()),
        ("expand", feature_union),
        ("select", SelectKBest(k=k, score="f_score")),
    ]
    with cached(training):
        return FeaturePipeline(stages, input_cols=MEASURES).fit(training)


def feature_union_select(
    spark: SparkSession, data_dir: str, *, k: int = 25
) -> DataFrame:
    """Return the F-score and selection flag of each polynomial term and principal component."""
    training = get_labelled_measures(Tables(spark, data_dir))
    selector = fit_union_selection(training, build_feature_expansion(), k).stages[
        "select"
    ]
    selected_cols = selector.output_cols
    return create_lookup_df(
        spark,
        [
            (feature_no, name.partition(SEPARATOR)[0], score, name in selected_cols)
            for feature_no, (name, score) in enumerate(
                selector["scores"].items(), start=1
            )
        ],
        "feature_no int, branch string, f_score double, selected boolean",
    )


def selected_union_vectors(
    spark: SparkSession, data_dir: str, *, k: int = 25
) -> DataFrame:
    """Assemble features selected by :func:`feature_union_select` into a vector per labelled sale."""
    training = get_labelled_measures(Tables(spark, data_dir))
    model = fit_union_selection(training, build_feature_expansion(), k)
    return assemble(model.transform(training), model.output_cols, keep=[SALE_ID, LABEL])
