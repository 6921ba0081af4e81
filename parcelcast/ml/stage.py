"""Base classes for pipeline stages: named settings, feature column tracking, and persistence.

Stages operate on named columns. ``input_cols`` lists a stage's input features, and a fitted
stage's ``output_cols`` lists the features for the next stage. All other columns pass through.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any, Self

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame, SparkSession

from parcelcast.operators.columns import require_columns
from parcelcast.schema import LABEL, PREDICTION
from parcelcast.session import run_concurrently


class Setting(Param):
    """A ``Param`` with a default value, named after the attribute it is assigned to."""

    def __init__(self, default: Any, doc: str) -> None:
        super().__init__(Params._dummy(), "", doc)
        self.default = default

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name


class Stage(Params, MLReadable, MLWritable):
    """Base stage. Settings are passed as keyword arguments and read with ``stage["name"]``."""

    input_cols = Setting(
        None, "the features to work on; in a pipeline, those of the step before"
    )
    # Name of a setting for which a model fitted with a large value also contains the models for
    # all smaller values. The fitted model must expose the same setting.
    size_setting: str | None = None

    def __init__(self, **settings: Any) -> None:
        super().__init__()
        self._setDefault(**{param.name: param.default for param in self.params})
        self._configure(settings)

    def __getitem__(self, name: str) -> Any:
        return self.getOrDefault(name)

    def with_settings(self, **settings: Any) -> Self:
        """Return a copy with the given settings overridden."""
        stage_copy = self.copy()
        stage_copy._configure(settings)
        return stage_copy

    def describe(self) -> dict[str, Any]:
        """Return the stage's type and settings. Stages with equal descriptions fit identically."""
        return {
            "type": type(self),
            **{param.name: self[param.name] for param in self.params},
        }

    def write(self) -> DefaultParamsWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _StageReader(cls)

    def _configure(self, settings: dict[str, Any]) -> None:
        param_names = [param.name for param in self.params]
        if unknown_names := sorted(set(settings) - set(param_names)):
            raise ValueError(
                f"{type(self).__name__} has no settings {unknown_names}; it has {param_names}"
            )
        self._set(**settings)

    def _inputs(self, df: DataFrame) -> list[str]:
        """Return the input feature columns after validating that they exist in ``df``."""
        if not self["input_cols"]:
            raise ValueError(f"{type(self).__name__} needs input_cols")
        require_columns(df, self["input_cols"], f"the input of {type(self).__name__}")
        return list(self["input_cols"])

    def _save_data(self, spark: SparkSession, path: str) -> None:
        """Save any state that is too large to store as a setting."""

    def _load_data(self, spark: SparkSession, path: str) -> None:
        """Load the state written by :meth:`_save_data`."""


class StageEstimator(Stage, Estimator):
    """A stage that is fitted on data to produce a model."""

    @classmethod
    def fit_together(cls, tasks: Sequence[tuple[Self, DataFrame]]) -> list[StageModel]:
        """Fit (stage, DataFrame) pairs concurrently. Subclasses may override this to share scans."""
        return run_concurrently(
            tasks[0][1].sparkSession, lambda task: task[0].fit(task[1]), tasks
        )


class StageModel(Stage, Model):
    """A fitted stage, or a transformer that needs no fitting."""

    @property
    def added_cols(self) -> list[str]:
        """The feature columns added by this stage."""
        return []

    @property
    def output_cols(self) -> list[str]:
        """The feature columns for the next stage. Includes the input columns by default."""
        return [*(self["input_cols"] or ()), *self.added_cols]

    def describe(self) -> dict[str, Any]:
        # Fitted tables and trees are not settings, so only copies of the same model compare equal.
        return {**super().describe(), "uid": self.uid}


class Regressor(StageEstimator):
    """An estimator that learns to predict a label. Rows with a missing label are skipped."""

    label_col = Setting(LABEL, "the column to predict")
    prediction_col = Setting(PREDICTION, "the column that the fitted model adds")


class RegressionModel(StageModel):
    """A fitted stage that adds a prediction column."""

    prediction_col = Setting(PREDICTION, "the column to add")

    @property
    def output_cols(self) -> list[str]:
        return [self["prediction_col"]]


def load_stage(spark: SparkSession, path: str) -> Stage:
    """Load a saved stage of any type."""
    return Stage.read().session(spark).load(path)


class _StageWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance._save_data(self.sparkSession, f"{path}/data")


class _StageReader(DefaultParamsReader):
    def load(self, path: str) -> Stage:
        stage = super().load(path)
        stage._load_data(self.sparkSession, f"{path}/data")
        return stage
