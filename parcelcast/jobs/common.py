"""Shared job utilities: the result type, model presets and forecast submission."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame

from parcelcast.ml.boosting import BoostedTrees
from parcelcast.ml.search import evaluate
from parcelcast.ml.stage import StageModel
from parcelcast.operators.compare import compare_with_template
from parcelcast.sources.exports import export_forecast
from parcelcast.sources.tables import Tables
from parcelcast.storage import materialize

logger = logging.getLogger(__name__)

Settings = Mapping[str, Any] | None

# Hyperparameter presets for the boosted models.
PRESETS: dict[str, dict[str, Any]] = {
    "binned": {
        "rounds": 430,
        "rate": 0.0021,
        "bins": 10,
        "leaves": 512,
        "leaf_size": 500,
        "row_share": 0.85,
        "feature_share": 0.35,
    },
    "depth5": {"rounds": 500, "rate": 0.037, "depth": 5, "row_share": 0.8},
    "depth6": {"rounds": 300, "rate": 0.033, "depth": 6, "row_share": 0.8},
    "two_year": {
        "rounds": 2930,
        "rate": 0.0025,
        "leaves": 32,
        "row_share": 0.95,
        "feature_share": 0.85,
    },
    "early_stopped": {
        "rounds": 2857,
        "patience": 143,
        "rate": 0.007,
        "depth": 7,
        "row_share": 0.6,
        "feature_share": 0.5,
    },
    # Final estimator for the pipelines that impute, expand and select features.
    "standard": {"rounds": 100, "rate": 0.1, "leaves": 31},
}


@dataclass(frozen=True)
class JobResult:
    """A job's main table, fitted models, metrics, auxiliary tables and output paths."""

    table: DataFrame
    models: dict[str, StageModel] = field(default_factory=dict)
    metrics: dict[str, Any] = field(default_factory=dict)
    side_tables: dict[str, DataFrame] = field(default_factory=dict)
    paths: dict[str, str] = field(default_factory=dict)


def log_metrics(**metrics: Any) -> dict[str, Any]:
    """Log the metrics and return them for use in a ``JobResult``."""
    for name, value in metrics.items():
        logger.info("%s: %s", name, value)
    return metrics


def build_boosted_model(
    preset: str, overrides: Settings = None, **settings: Any
) -> BoostedTrees:
    """Build a boosted model from a preset, applying job settings and then caller overrides."""
    return BoostedTrees(**{**PRESETS[preset], **settings, **(overrides or {})})


def validation_mae(model: StageModel, valid_df: DataFrame) -> float | None:
    """Return the model's MAE rounded to 5 decimals, or None if the validation set is empty."""
    mae = evaluate(model, valid_df)
    return None if mae is None else round(mae, 5)


def write_submission(
    tables: Tables,
    forecast: DataFrame,
    output: str,
    decimals: int,
    score: float | None = None,
) -> tuple[DataFrame, dict[str, str]]:
    """Materialize a forecast, validate it against the scoring template, and write it as CSV.

    Returns the materialized forecast and the output path. Nothing is written if validation fails.
    """
    forecast = materialize(forecast, "forecast")
    comparison = compare_with_template(
        forecast, tables.read("scoring_template")
    ).first()
    if not comparison.same_shape or comparison.n_missing or comparison.n_incomplete:
        raise ValueError(
            f"the forecast does not fill the template: {comparison.asDict()}"
        )
    path = export_forecast(forecast, output, decimals=decimals, score=score)
    return forecast, log_metrics(forecast_csv=path)
