"""Pipelines, feature unions, and a wrapper that turns a function into a stage."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.ml.util import MLWriter
from pyspark.sql import DataFrame, SparkSession

from parcelcast.functions.literals import quoted
from parcelcast.ml.stage import Setting, Stage, StageEstimator, StageModel, load_stage
from parcelcast.session import run_concurrently

SEPARATOR = "__"


class FunctionStage(StageModel):
    """Wraps a DataFrame transformation as a stage: ``FunctionStage(multiply_columns, factor=2)``.

    The function's keyword arguments are regular settings, so a grid search can tune them. A
    ``columns`` parameter defaults to the stage's input features. To save the stage, the
    function must be importable and its arguments must be JSON-serializable.
    """

    arguments = Setting({}, "the function's named arguments")
    adds = Setting((), "the features that the function adds")
    function_name = Setting(None, "module:function, recorded when the stage is saved")

    def __init__(
        self, function: Callable[..., DataFrame] | None = None, **settings: Any
    ) -> None:
        self._function = function
        super().__init__(**settings)

    @property
    def added_cols(self) -> list[str]:
        return list(self["adds"])

    def write(self) -> MLWriter:
        import_path = f"{self._function.__module__}:{self._function.__qualname__}"
        if "<" in import_path:
            raise ValueError(
                f"cannot save {import_path}, as it cannot be imported by name"
            )
        return Stage.write(self.with_settings(function_name=import_path))

    def _configure(self, settings: dict[str, Any]) -> None:
        param_names = {param.name for param in self.params}
        super()._configure(
            {name: value for name, value in settings.items() if name in param_names}
        )
        if kwargs := {
            name: value for name, value in settings.items() if name not in param_names
        }:
            try:
                inspect.signature(self._function).bind_partial(None, **kwargs)
            except TypeError as error:
                raise ValueError(f"{self._function!r} {error}") from None
            self._set(arguments={**self["arguments"], **kwargs})

    def _transform(self, df: DataFrame) -> DataFrame:
        kwargs = dict(self["arguments"])
        if (
            "columns" in inspect.signature(self._function).parameters
            and "columns" not in kwargs
        ):
            kwargs["columns"] = self._inputs(df)
        return self._function(df, **kwargs)

    def _load_data(self, spark: SparkSession, path: str) -> None:
        self._function = pkgutil.resolve_name(self["function_name"])


class _Composite(Stage):
    """A stage made of named stages, whose settings are addressed as ``<name>__<setting>``."""

    names = Setting((), "the names of the stages, in order")

    def __init__(
        self, stages: Sequence[tuple[str, Stage]] = (), **settings: Any
    ) -> None:
        self.stages = dict(stages)
        if len(self.stages) < len(stages) or any(
            SEPARATOR in name for name in self.stages
        ):
            raise ValueError(
                f"stage names must differ and must not contain {SEPARATOR!r}"
            )
        super().__init__(names=list(self.stages), **settings)

    def describe(self) -> dict[str, Any]:
        return {
            **super().describe(),
            "stages": [stage.describe() for stage in self.stages.values()],
        }

    def _configure(self, settings: dict[str, Any]) -> None:
        super()._configure(
            {key: value for key, value in settings.items() if SEPARATOR not in key}
        )
        self.stages = dict(self.stages)
        for key, value in settings.items():
            name, separator, setting = key.partition(SEPARATOR)
            if separator and name not in self.stages:
                raise ValueError(
                    f"{key!r} names no stage; there are {list(self.stages)}"
                )
            if separator:
                self.stages[name] = self.stages[name].with_settings(**{setting: value})

    def _save_data(self, spark: SparkSession, path: str) -> None:
        def save_stage(name: str) -> None:
            self.stages[name].write().session(spark).save(f"{path}/{name}")

        run_concurrently(spark, save_stage, self.stages)

    def _load_data(self, spark: SparkSession, path: str) -> None:
        names = self["names"]
        loaded_stages = run_concurrently(
            spark, lambda name: load_stage(spark, f"{path}/{name}"), names
        )
        self.stages = dict(zip(names, loaded_stages, strict=True))


class FeaturePipeline(_Composite, StageEstimator):
    """Fits named stages in order, each on the previous stage's output data and feature columns."""

    def up_to(self, name: str) -> FeaturePipeline:
        """Return a pipeline of the stages up to and including the named one."""
        stages = list(self.stages.items())[: self["names"].index(name) + 1]
        return FeaturePipeline(stages, input_cols=self["input_cols"])

    def _fit(self, df: DataFrame) -> FeaturePipelineModel:
        feature_cols = self["input_cols"]
        fitted_stages = []
        for name, stage in self.stages.items():
            if fitted_stages:
                df = fitted_stages[-1][1].transform(df)
            [model] = fit_stages([(with_default_features(stage, feature_cols), df)])
            fitted_stages.append((name, model))
            feature_cols = model.output_cols
        return FeaturePipelineModel(fitted_stages, input_cols=self["input_cols"])


class FeaturePipelineModel(_Composite, StageModel):
    """Applies fitted stages in order. Access an individual stage with ``model.stages[name]``."""

    @property
    def output_cols(self) -> list[str]:
        return (
            self.stages[self["names"][-1]].output_cols
            if self.stages
            else super().output_cols
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        for stage in self.stages.values():
            df = stage.transform(df)
        return df


class FeatureUnion(_Composite, StageEstimator):
    """Fits named branches on the same input. A branch can be any stage, including another union."""

    def _fit(self, df: DataFrame) -> FeatureUnionModel:
        branches = [
            with_default_features(stage, self["input_cols"])
            for stage in self.stages.values()
        ]
        models = fit_stages([(branch, df) for branch in branches])
        fitted_branches = list(zip(self.stages, models, strict=True))
        return FeatureUnionModel(fitted_branches, input_cols=self["input_cols"])


class FeatureUnionModel(_Composite, StageModel):
    """Appends each branch's features as ``<branch>__<feature>`` columns, without a join.

    Every branch receives the original input columns, even if another branch modifies them.
    """

    @property
    def output_cols(self) -> list[str]:
        return [
            name + SEPARATOR + feature
            for name, branch in self.stages.items()
            for feature in branch.output_cols
        ]

    def _transform(self, df: DataFrame) -> DataFrame:
        backup_cols = {
            f"_{self.uid}_{i}": quoted(column) for i, column in enumerate(df.columns)
        }
        restore_exprs = [
            f"{backup} AS {column}" for backup, column in backup_cols.items()
        ]
        df = df.selectExpr(
            "*", *(f"{column} AS {backup}" for backup, column in backup_cols.items())
        )
        added_cols: list[str] = []
        for name, branch in self.stages.items():
            aliases = {
                quoted(name + SEPARATOR + column): quoted(column)
                for column in branch.output_cols
            }
            alias_exprs = [f"{column} AS {alias}" for alias, column in aliases.items()]
            retained_backups = () if name == self["names"][-1] else backup_cols
            df = branch.transform(df).selectExpr(
                *restore_exprs, *added_cols, *alias_exprs, *retained_backups
            )
            added_cols += aliases
        return df


def with_default_features(stage: Stage, feature_cols: Sequence[str] | None) -> Stage:
    """Return the stage with ``input_cols`` set to ``feature_cols``, unless it is already set."""
    if stage["input_cols"] is None and feature_cols is not None:
        return stage.with_settings(input_cols=list(feature_cols))
    return stage


def fit_stages(
    tasks: Sequence[tuple[Stage, DataFrame]],
    estimator_cls: type[Stage] = StageEstimator,
) -> list[StageModel]:
    """Fit each stage on its DataFrame via ``estimator_cls.fit_together`` (concurrent by default).

    All estimators must be instances of ``estimator_cls``. Stages on the same DataFrame share one
    fit if they are identical or differ only in their size setting. Stages that need no fitting
    are returned unchanged.
    """
    indices_by_key: dict[tuple[int, str], list[int]] = {}
    for i, (stage, df) in enumerate(tasks):
        description = {**stage.describe(), stage.size_setting: None}
        indices_by_key.setdefault((id(df), repr(description)), []).append(i)

    def get_largest_task(indices: list[int]) -> tuple[Stage, DataFrame]:
        stage, df = tasks[indices[0]]
        if size_setting := stage.size_setting:
            stage = stage.with_settings(
                **{size_setting: max(tasks[i][0][size_setting] for i in indices)}
            )
        return stage, df

    stages = [stage for stage, _ in tasks]
    groups = [
        indices
        for indices in indices_by_key.values()
        if not isinstance(stages[indices[0]], StageModel)
    ]
    models = (
        estimator_cls.fit_together(list(map(get_largest_task, groups)))
        if groups
        else []
    )
    for indices, model in zip(groups, models, strict=True):
        size_setting, models_by_size = stages[indices[0]].size_setting, {}
        for i in indices:
            if size_setting and (size := stages[i][size_setting]) not in models_by_size:
                models_by_size[size] = model.with_settings(**{size_setting: size})
            stages[i] = models_by_size[size] if size_setting else model
    return stages
