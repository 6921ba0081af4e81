"""Random forest regression on named feature columns, and base classes shared with boosted trees."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from parcelcast.functions.literals import double_value_sql, quoted
from parcelcast.ml.ensemble import ForestLearner, Tree, TreeEnsemble, load_trees
from parcelcast.ml.large_forest import grow_forest, with_forest_sum
from parcelcast.ml.packed import PackedRows, pack_blocks
from parcelcast.ml.stage import RegressionModel, Regressor, Setting
from parcelcast.ml.trees.histograms import label_quantization_step
from parcelcast.ml.trees.nodes import NODE, Edges
from parcelcast.ml.vectors import FEATURES, as_vector
from parcelcast.storage import Location, checkpointed, scratch_folder

# Spark's trees don't support missing values. One split isolates a sentinel below all real values.
MISSING_SENTINEL = -1e300
# Maximum tree depth supported by Spark.
MAX_DEPTH = 30

# Training uses one task per FEW_TASK_ROWS rows up to FEW_TASKS, then one per MAX_TASK_ROWS rows.
FEW_TASK_ROWS = 10_000
FEW_TASKS = 32
MAX_TASK_ROWS = 500_000

# Row limit for Spark's learner, which keeps all nodes on the driver and resends them at each level.
COLLECTED_FOREST_ROWS = 10_000

# Significant digits to keep, since the low-order bits of a distributed sum vary between runs.
STABLE_DIGITS = 12


@dataclass(frozen=True)
class TrainingData:
    """Rows of ``label``, ``validates`` and feature values, with training label statistics."""

    rows: DataFrame
    partitions: int
    edges: Edges
    labels: Row

    def packed(self, output_dir: Location) -> PackedRows:
        """Pack the rows into binned blocks and write them to a new directory."""
        label_stats = self.labels
        mean = round_mean(self.labels.mean)
        blocks_df = pack_blocks(
            self.rows.withColumn("label", F.col("label") - mean), self.edges
        )
        label_step = label_quantization_step(label_stats.n_train, label_stats.deviation)
        row_counts = label_stats.n_train, label_stats.n_valid
        return PackedRows(
            _materialize_to_parquet(blocks_df, output_dir),
            self.partitions,
            self.edges,
            *row_counts,
            mean,
            label_step,
        )


class TreeRegressor(Regressor):
    """Base estimator for regression trees on binned features. Supports missing values."""

    depth = Setting(None, "the most splits from root to leaf")
    leaf_size = Setting(20, "the fewest training rows in a leaf")
    bins = Setting(100, "the most bins per feature")
    bin_sample = Setting(
        20_000, "the most training rows from which the bin edges are taken"
    )
    feature_share = Setting(1.0, "the share of the features that is open to each split")
    seed = Setting(42, "the seed of all random draws")
    key_col = Setting(None, "a column that tells rows apart; by default the first")
    tasks = Setting(
        None, "the partitions of a fit; by default they follow the number of rows"
    )

    def _check_settings(self) -> None:
        if (
            self["leaf_size"] < 1
            or self["bins"] < 2
            or not 0 < self["feature_share"] <= 1
        ):
            raise ValueError(
                "trees need a row per leaf, 2 bins, and a feature share in (0, 1]"
            )

    @contextmanager
    def _arranged(self, df: DataFrame, is_validation: Column) -> Iterator[TrainingData]:
        """Yield the labelled rows in a deterministic order, along with their bin edges.

        Row sampling is positional, so rows are repartitioned by key and sorted within partitions.
        This makes training independent of the input layout and the cluster, and ensures that a
        retried task samples the same rows.
        """
        label_col = self["label_col"]
        feature_cols = self._inputs(df)
        value_cols = _value_column_names(len(feature_cols))
        labelled_df = df.dropna(subset=label_col).select(
            F.xxhash64(quoted(self["key_col"] or df.columns[0])).alias("key"),
            F.col(label_col).cast("double").alias("label"),
            is_validation.alias("validates"),
            *map(F.expr, _value_expressions(feature_cols)),
        )
        with scratch_folder(df.sparkSession, "tree-rows") as scratch_dir:
            labelled_df = _materialize_to_parquet(labelled_df, scratch_dir)
            train_label = F.when(~F.col("validates"), F.col("label"))
            label_stats = labelled_df.agg(
                F.count(train_label).alias("n_train"),
                F.count_if("validates").alias("n_valid"),
                F.avg(train_label).alias("mean"),
                F.stddev_pop(train_label).alias("deviation"),
                F.array(F.min(train_label), F.max(train_label)).alias("bounds"),
            ).first()
            if not label_stats.n_train:
                raise ValueError("there are no training rows")
            train_df = labelled_df.filter(~F.col("validates"))
            sample = (
                train_df.orderBy("key", F.array(*value_cols))
                .limit(self["bin_sample"])
                .toArrow()
            )
            edges = [
                bin_edges(sample[name].to_numpy(), self["bins"]) for name in value_cols
            ]
            n_partitions = self["tasks"] or _task_count(label_stats.n_train)
            partitioned_df = labelled_df.repartition(n_partitions, "key")
            sorted_df = partitioned_df.sortWithinPartitions(
                *value_cols, "key", "label"
            ).drop("key")
            yield TrainingData(sorted_df, n_partitions, edges, label_stats)

    def _n_open(self, edges: Edges) -> int:
        """Return the number of candidate features per split."""
        return math.ceil(self["feature_share"] * len(edges))


class TreeModel(RegressionModel):
    """Predicts ``base`` plus ``weight`` times the sum of its trees' predictions."""

    base = Setting(0.0, "the constant to which the trees are added")
    weight = Setting(1.0, "the factor of every tree")
    edges = Setting(None, "the inner bin edges of each feature")
    ensemble: Sequence[Tree] = ()

    def _with_features(self, df: DataFrame, output_col: str) -> DataFrame:
        return _with_bins(
            df.selectExpr("*", *_value_expressions(self._inputs(df))),
            self["edges"],
            output_col,
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        prediction_col = self["prediction_col"]
        bins_col = "_tree_bins"
        sum_col = "_tree_sum"
        if not self.ensemble:
            return df.withColumn(prediction_col, F.lit(self["base"]))
        ensemble = TreeEnsemble(df.sparkSession, self.ensemble, self["weight"])
        scored_df = ensemble.transform(
            self._with_features(df, bins_col), bins_col, sum_col
        )
        return scored_df.withColumn(prediction_col, self["base"] + F.col(sum_col)).drop(
            bins_col, sum_col
        )

    def _save_data(self, spark: SparkSession, path: str) -> None:
        if self.ensemble:
            TreeEnsemble(spark, self.ensemble, self["weight"]).save(path)

    def _load_data(self, spark: SparkSession, path: str) -> None:
        if Location(spark, path).exists():
            self.ensemble = load_trees(spark, path)


class StoredForestModel(RegressionModel):
    """A forest with its subtrees in a DataFrame. Scoring uses joins, so streaming is unsupported."""

    base = Setting(0.0, "the constant to which the trees are added")
    weight = Setting(1.0, "the factor of every tree")
    edges = Setting(None, "the inner bin edges of each feature")
    bounds = Setting(None, "the lowest and the highest training label")
    top_nodes = Setting((), "each tree's nodes above its subtrees")
    subtrees: DataFrame

    @property
    def tops(self) -> list[np.ndarray]:
        """The top nodes of each tree, which route a row to its subtree."""
        return [np.array(list(map(tuple, nodes)), NODE) for nodes in self["top_nodes"]]

    def _transform(self, df: DataFrame) -> DataFrame:
        feature_exprs = to_feature_columns(self._inputs(df))
        sum_col = "_tree_sum"
        scored_df = with_forest_sum(
            df, feature_exprs, self["edges"], self.tops, self.subtrees, sum_col
        )
        # Clip so that rounding error cannot push a prediction outside the training label range.
        min_label, max_label = map(F.lit, self["bounds"])
        prediction = F.least(
            F.greatest(self["base"] + self["weight"] * F.col(sum_col), min_label),
            max_label,
        )
        return scored_df.withColumn(self["prediction_col"], prediction).drop(sum_col)

    def _save_data(self, spark: SparkSession, path: str) -> None:
        self.subtrees.write.parquet(path)

    def _load_data(self, spark: SparkSession, path: str) -> None:
        self.subtrees = spark.read.parquet(path)


class RandomForest(TreeRegressor):
    """Averages regression trees, each trained on a bootstrap sample of all rows.

    Unpruned trees grow with the data, so above ``COLLECTED_FOREST_ROWS`` training rows they are
    stored in a DataFrame instead of being collected to the driver.
    """

    trees = Setting(10, "the number of trees")
    depth = Setting(MAX_DEPTH, "the most splits from root to leaf")
    leaf_size = Setting(1, "the fewest training rows in a leaf")
    bins = Setting(
        64, "the most bins per feature; every node of every tree pays for each"
    )

    def _fit(self, df: DataFrame) -> TreeModel | StoredForestModel:
        self._check_settings()
        if self["trees"] < 1 or self["depth"] < 0:
            raise ValueError(
                "a forest needs at least one tree, and a depth of 0 or more"
            )
        with self._arranged(df, F.lit(False)) as train_data:
            is_small = train_data.labels.n_train <= COLLECTED_FOREST_ROWS
            model = (
                self._collected_forest(train_data)
                if is_small
                else self._stored_forest(train_data)
            )
        column_settings = {
            "input_cols": self._inputs(df),
            "prediction_col": self["prediction_col"],
        }
        return model.with_settings(**column_settings)

    def _collected_forest(self, train_data: TrainingData) -> TreeModel:
        feature_fraction = self["feature_share"]
        learner = ForestLearner(
            train_data.rows.sparkSession,
            numTrees=self["trees"],
            maxDepth=self["depth"],
            maxBins=self["bins"],
            minInstancesPerNode=self["leaf_size"],
            featureSubsetStrategy=(
                "all" if feature_fraction == 1 else str(float(feature_fraction))
            ),
        )
        with checkpointed(
            _with_bins(train_data.rows, train_data.edges, FEATURES)
        ) as binned_df:
            trees = learner.grow(binned_df, self["seed"])
        model = TreeModel(weight=1 / len(trees), edges=train_data.edges)
        model.ensemble = trees
        return model

    def _stored_forest(self, train_data: TrainingData) -> StoredForestModel:
        forest_params = (
            self["trees"],
            self["depth"],
            self["leaf_size"],
            self._n_open(train_data.edges),
        )
        with scratch_folder(train_data.rows.sparkSession, "forest") as scratch_dir:
            packed_rows = train_data.packed(scratch_dir)
            top_nodes, subtrees_df = grow_forest(
                packed_rows, *forest_params, self["seed"]
            )
        model = StoredForestModel(
            base=packed_rows.mean,
            weight=packed_rows.unit / len(top_nodes),
            edges=packed_rows.edges,
            bounds=train_data.labels.bounds,
            top_nodes=[nodes.tolist() for nodes in top_nodes],
        )
        model.subtrees = subtrees_df
        return model


def bin_edges(values: np.ndarray, max_bins: int) -> list[float]:
    """Compute midpoint edges for up to ``max_bins`` approximately equal-frequency bins.

    A frequent value's count is capped at one bin, leaving the remaining bins for other values.
    """
    distinct_values, counts = np.unique_counts(values)
    edges = distinct_values[:-1] / 2 + distinct_values[1:] / 2
    if len(distinct_values) > max_bins:
        top_counts = np.sort(counts)[::-1][:max_bins]
        candidate_bin_sizes = (
            len(values) - top_counts.cumsum() + top_counts
        ) / np.arange(max_bins, 0, -1)
        cum_counts = np.minimum(counts, candidate_bin_sizes.min()).cumsum()
        edge_indices = cum_counts.searchsorted(
            cum_counts[-1] * (np.arange(1, max_bins) - 1e-9) / max_bins
        )
        edges = edges[edge_indices.clip(max=len(edges) - 1)]
    return np.unique(edges[np.isfinite(edges)]).tolist()


def to_feature_columns(feature_cols: Sequence[str]) -> list[Column]:
    """Cast the features to double, replacing missing values with ``MISSING_SENTINEL``."""
    return [
        F.expr(double_value_sql(feature, MISSING_SENTINEL)) for feature in feature_cols
    ]


def round_mean(mean: float) -> float:
    """Round a mean to drop the digits that depend on summation order."""
    return float(f"{mean:.{STABLE_DIGITS}g}")


def _materialize_to_parquet(df: DataFrame, output_dir: Location) -> DataFrame:
    df.write.parquet(output_dir.path)
    return df.sparkSession.read.schema(df.schema).parquet(output_dir.path)


def _value_column_names(n_features: int) -> list[str]:
    return [f"_tree_value_{i}" for i in range(n_features)]


def _value_expressions(feature_cols: Sequence[str]) -> list[str]:
    feature_aliases = zip(
        feature_cols, _value_column_names(len(feature_cols)), strict=True
    )
    return [
        f"{double_value_sql(feature, MISSING_SENTINEL)} AS {alias}"
        for feature, alias in feature_aliases
    ]


def _with_bins(df: DataFrame, edges: Edges, output_col: str) -> DataFrame:
    """Replace the value columns with a single vector column of bin indices."""
    value_cols = _value_column_names(len(edges))
    bin_cols = [f"{value_col}_bin" for value_col in value_cols]
    # Bucketizer requires at least one inner edge, even for a constant feature.
    splits = [[-math.inf, *(inner_edges or [0.0]), math.inf] for inner_edges in edges]
    binned_df = Bucketizer(
        splitsArray=splits, inputCols=value_cols, outputCols=bin_cols
    ).transform(df)
    return binned_df.select(
        "*", as_vector(F.array(*bin_cols), len(bin_cols), output_col)
    ).drop(*value_cols, *bin_cols)


def _task_count(n_rows: int) -> int:
    """Choose a task count. Each task sends a histogram per node, so small inputs use few tasks."""
    return max(
        min(math.ceil(n_rows / FEW_TASK_ROWS), FEW_TASKS),
        math.ceil(n_rows / MAX_TASK_ROWS),
    )
