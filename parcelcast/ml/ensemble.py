"""Spark jobs that train regression trees: gradient boosting and Spark's built-in random forest.

PySpark has no API for combining tree models. The JVM ``GBTRegressionModel`` can be constructed from
any Spark regression trees, so this module calls its public JVM interface.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from contextlib import ExitStack
from functools import partial
from itertools import chain
from typing import Any

import numpy as np
from py4j.java_gateway import JavaClass, JavaObject
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from parcelcast.ml.packed import PackedRows, distribute_blocks, summed
from parcelcast.ml.trees.histograms import Histograms, Request
from parcelcast.ml.trees.residuals import (
    Bundle,
    TreesByFit,
    Plans,
    advanced,
    boosted_in_place,
    copy_with,
    counted,
    map_bundles,
    grow_planned_trees,
)
from parcelcast.storage import kept
from parcelcast.workers import without_delays

# Rounds between residual cache refreshes. Each pass reapplies all trees added since the last one.
CACHE_ROUNDS = 5

Tree = JavaObject


class BoostingLearner:
    """Trains several boosted models at once. Each Spark job adds a level to their current trees."""

    def __init__(self, spark: SparkSession, fits: Sequence[PackedRows]) -> None:
        self._spark, self._checkpoint = spark, ExitStack()
        self._in_place = all(rows.partitions == 1 for rows in fits)
        fit_ids_by_group: dict[int, list[int]] = {}
        for fit_id, rows in enumerate(fits):
            # Don't group fits that are boosted in place, so each can run in its own task.
            fit_ids_by_group.setdefault(
                fit_id if self._in_place else id(rows), []
            ).append(fit_id)
        groups = list(fit_ids_by_group.values())
        blocks = distribute_blocks([fits[group[0]] for group in groups])
        self._blocks = blocks.map(
            lambda block: [copy_with(block, fit=fit_id) for fit_id in groups[block.fit]]
        )

    def grow(self, plans: Plans) -> tuple[TreesByFit, dict[int, np.ndarray]]:
        """Run the planned rounds and checkpoint the residuals. Fits without a plan are finished.

        Returns the new trees and the total absolute validation error after each tree so far.
        """
        with ExitStack() as caches, self._checkpoint.pop_all():
            if self._in_place:
                new_trees: TreesByFit = {fit_id: [] for fit_id in plans}
                blocks = _apply_step(self._blocks, boosted_in_place, plans)
            else:
                new_trees, blocks = self._grow_across_tasks(plans, caches)
            self._blocks = self._checkpoint.enter_context(
                kept(self._spark, blocks, True)
            )
            flat_blocks = self._blocks.flatMap(iter)
            results = flat_blocks.map(
                lambda block: (block.fit, block.trees, block.errors)
            ).collect()
        errors = {}
        for fit_id, trees, error_sums in results:
            new_trees[fit_id] = new_trees[fit_id] + trees
            if error_sums:
                errors[fit_id] = errors.get(fit_id, 0) + np.array(error_sums)
        return new_trees, errors

    def close(self) -> None:
        """Release the checkpointed residuals."""
        self._checkpoint.close()

    def _grow_across_tasks(
        self, plans: Plans, caches: ExitStack
    ) -> tuple[TreesByFit, RDD[Bundle]]:
        def slice_plans(rounds: slice) -> Plans:
            return {
                fit_id: copy_with(plan, seeds=plan.seeds[rounds])
                for fit_id, plan in plans.items()
            }

        blocks, pending_trees, new_trees = (
            self._blocks,
            {},
            {fit_id: [] for fit_id in plans},
        )
        for start in range(
            0, max(len(plan.seeds) for plan in plans.values()), CACHE_ROUNDS
        ):
            batch_plans = slice_plans(slice(start, start + CACHE_ROUNDS))
            prev_blocks = blocks
            blocks = _apply_step(prev_blocks, advanced, batch_plans, pending_trees)
            caches.enter_context(kept(self._spark, blocks))
            pending_trees = grow_planned_trees(
                batch_plans, partial(_count, blocks, batch_plans)
            )
            new_trees = {
                fit_id: trees + pending_trees[fit_id]
                for fit_id, trees in new_trees.items()
            }
            prev_blocks.unpersist()
        return new_trees, _apply_step(
            blocks, advanced, slice_plans(slice(0)), pending_trees
        )


class ForestLearner:
    """Wraps Spark's ``RandomForestRegressor``, configured with the given parameters."""

    def __init__(self, spark: SparkSession, **parameters: Any) -> None:
        self._learner = _get_java_class(spark, "RandomForestRegressor")()
        for name, value in parameters.items():
            self._learner.set(self._learner.getParam(name), value)

    def grow(self, rows: DataFrame, seed: int) -> list[Tree]:
        """Fit a forest on the ``features`` and ``label`` columns and return its trees."""
        return list(self._learner.setSeed(seed).fit(rows._jdf).trees())


class TreeEnsemble:
    """Sums the predictions of one or more trees, scaled by a shared weight."""

    def __init__(
        self, spark: SparkSession, trees: Sequence[Tree], weight: float
    ) -> None:
        gateway = spark.sparkContext._gateway
        java_trees = gateway.new_array(
            _get_java_class(spark, "DecisionTreeRegressionModel"), len(trees)
        )
        java_weights = gateway.new_array(gateway.jvm.double, len(trees))
        for i, tree in enumerate(trees):
            java_trees[i], java_weights[i] = tree, float(weight)
        self._spark = spark
        self._model = _get_java_class(spark, "GBTRegressionModel")(
            "tree_sum", java_trees, java_weights
        )

    def transform(self, rows: DataFrame, features_col: str, output: str) -> DataFrame:
        """Add an ``output`` column with the prediction for each vector in ``features_col``."""
        model = self._model.setFeaturesCol(features_col).setPredictionCol(output)
        return DataFrame(model.transform(rows._jdf), rows.sparkSession)

    def save(self, path: str) -> None:
        """Write the trees as a ``GBTRegressionModel``."""
        self._model.write().session(self._spark._jsparkSession).save(path)


def load_trees(spark: SparkSession, path: str) -> list[Tree]:
    """Load the trees of a saved :class:`TreeEnsemble`."""
    reader = (
        _get_java_class(spark, "GBTRegressionModel")
        .read()
        .session(spark._jsparkSession)
    )
    return list(reader.load(path).trees())


def _apply_step(blocks: RDD[Bundle], step: Callable, *arguments: Any) -> RDD[Bundle]:
    bound_step = partial(step, *arguments)
    return blocks.mapPartitions(
        lambda partition: map_bundles(bound_step, without_delays(partition))
    )


def _count(
    blocks: RDD[Bundle], plans: Plans, since: TreesByFit, requests: dict[int, Request]
) -> Histograms:
    def build_histograms(partition: Iterable[Bundle]) -> list[Histograms]:
        return [
            counted(
                plans, since, requests, chain.from_iterable(without_delays(partition))
            )
        ]

    return summed(blocks.mapPartitions(build_histograms))


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    return JavaClass(
        f"org.apache.spark.ml.regression.{name}", spark._jvm._gateway_client
    )
