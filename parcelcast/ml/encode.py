"""Label encoding, equal-width binning and one-hot encoding."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.functions.flags import indicator
from parcelcast.functions.literals import quoted
from parcelcast.functions.numeric import bin_index, finite_or_null
from parcelcast.ml.stage import Setting, StageEstimator, StageModel
from parcelcast.operators.columns import (
    numeric_columns,
    require_columns,
    select_columns,
    union_by_name,
)
from parcelcast.operators.joins import lookup_join
from parcelcast.operators.ordering import with_running_weight
from parcelcast.schema import LABEL
from parcelcast.session import cached
from parcelcast.storage import materialize

# Size of a code and its broadcast hash table entry, excluding the string itself.
BYTES_PER_CODE = 64


class LabelEncoder(StageEstimator):
    """Encodes strings as their 0-based rank in code-point order. Numeric columns are unchanged.

    Booleans are treated as the strings ``False`` and ``True``.
    """

    null_text = Setting("-1", "the text that a null counts as")

    def _fit(self, df: DataFrame) -> LabelEncoderModel:
        return self.fit_shared({"rows": df})

    def fit_shared(self, tables: Mapping[str, DataFrame]) -> LabelEncoderModel:
        """Fit one codebook across several tables, with per-table value counts in ``n_<name>``."""
        first_df = next(iter(tables.values()))
        feature_cols = self._inputs(first_df)
        numeric_cols = numeric_columns(first_df)
        categorical_cols = [name for name in feature_cols if name not in numeric_cols]
        values_df = union_by_name(
            _unpivot_as_strings(df, categorical_cols, self["null_text"]).withColumn(
                "source", F.lit(name)
            )
            for name, df in tables.items()
        )
        counts_df = values_df.groupBy("column_name", "text_value").agg(
            *(F.count_if(F.col("source") == name).alias(f"n_{name}") for name in tables)
        )
        ranked_df = with_running_weight(
            materialize(counts_df, "text-counts"),
            ["column_name"],
            "text_value",
            F.lit(1),
        )
        code = F.col("weight_before").cast("int").alias("code")
        codebook_df = ranked_df.select(
            "column_name", "text_value", code, *counts_df.columns[2:]
        )
        model = LabelEncoderModel(input_cols=feature_cols, null_text=self["null_text"])
        model.book = materialize(codebook_df, "code-book")
        size = F.sum(F.octet_length("text_value") + BYTES_PER_CODE)
        sizes = dict(model.book.groupBy("column_name").agg(size).collect())
        return model.with_settings(
            book_bytes={name: sizes.get(name, 0) for name in categorical_cols}
        )


class LabelEncoderModel(StageModel):
    """Replaces strings with their codes. Unseen values become null.

    The codebook (``book``) stays a DataFrame because cardinality grows with the data. Each column's
    lookup table is broadcast only if its measured size is small enough.
    """

    null_text = Setting("-1", "the text that a null counts as")
    book_bytes = Setting(
        None, "the coded columns, each with the measured size of its codes"
    )
    book: DataFrame | None = None

    def _transform(self, df: DataFrame) -> DataFrame:
        columns, sizes = df.columns, self["book_bytes"]
        require_columns(df, sizes)
        string_cols = {
            name: _cast_to_string(df, name, self["null_text"]) for name in sizes
        }
        df = unencoded_df = df.withColumns(string_cols)
        for name in string_cols:
            lookup_df = self.book.filter(F.col("column_name") == name).select(
                F.col("text_value").alias(name), F.col("code").alias(f"_{name}")
            )
            df = lookup_join(
                df, lookup_df, name, table_bytes=sizes[name], probe=unencoded_df
            )
        encoded_df = df.withColumns({name: F.col(f"_{name}") for name in string_cols})
        return select_columns(encoded_df, columns)

    def _save_data(self, spark: SparkSession, path: str) -> None:
        self.book.write.parquet(path)

    def _load_data(self, spark: SparkSession, path: str) -> None:
        self.book = spark.read.parquet(path)


class EqualWidthBinner(StageEstimator):
    """Fits right-closed, equal-width bins between a column's minimum and maximum."""

    value_col = Setting(None, "the column to cut")
    bin_col = Setting("bin", "the feature to add")
    bins = Setting(10, "the number of bins")

    def _fit(self, df: DataFrame) -> EqualWidthBinnerModel:
        value = finite_or_null(F.col(self["value_col"]).cast("double"))
        n_bins = self["bins"]
        require_columns(df, [self["value_col"]])
        low, high = df.agg(F.min(value), F.max(value)).first()
        edges = None
        if low is not None:
            edges = [
                low + step * (high - low) / n_bins
                for step in range(1, n_bins)
                if low < high
            ]
        model_settings = {
            name: self[name] for name in ("input_cols", "value_col", "bin_col")
        }
        return EqualWidthBinnerModel(edges=edges, **model_settings)


class EqualWidthBinnerModel(StageModel):
    """Adds the 0-based bin index. Values outside the fitted range fall in the first or last bin."""

    value_col = Setting(None, "the column to cut")
    bin_col = Setting("bin", "the feature to add")
    edges = Setting(
        None, "the inner edges: empty for a constant column, None for an empty one"
    )

    @property
    def added_cols(self) -> list[str]:
        return [self["bin_col"]]

    def _transform(self, df: DataFrame) -> DataFrame:
        edges = self["edges"]
        index = F.lit(None) if edges is None else bin_index(self["value_col"], edges)
        return df.withColumn(self["bin_col"], index.cast("int"))


class FixedOneHotEncoder(StageModel):
    """One-hot encodes integer codes as ``<feature>_0`` and up, whether or not each code occurs."""

    code_cols = Setting(None, "the features to replace; by default all")
    width = Setting(5, "the number of indicators per feature")
    null_code = Setting(0, "the code that a null counts as; None gives all zeros")
    strict = Setting(
        False, "stop on a code that does not fit, instead of giving all zeros"
    )

    @property
    def output_cols(self) -> list[str]:
        passthrough_cols = [
            name for name in self["input_cols"] or () if name not in self._coded()
        ]
        return passthrough_cols + [
            f"{name}_{code}" for name in self._coded() for code in range(self["width"])
        ]

    def misfits(self) -> Column:
        """Count the out-of-range codes in each row."""
        return reduce(add, (indicator(self._misfit(name)) for name in self._coded()))

    def _coded(self) -> Sequence[str]:
        return self["code_cols"] or self["input_cols"]

    def _misfit(self, name: str) -> Column:
        return ~F.col(name).between(0, self["width"] - 1)

    def _transform(self, df: DataFrame) -> DataFrame:
        indicators = {}
        for name in self._coded():
            code = F.coalesce(F.col(name), F.lit(self["null_code"]))
            if self["strict"]:
                error_message = F.concat(
                    F.lit(f"{name} has a code without an indicator: "), code
                )
                code = F.when(
                    self._misfit(name), F.raise_error(error_message)
                ).otherwise(code)
            indicators |= {
                f"{name}_{i}": indicator(code == i) for i in range(self["width"])
            }
        return df.withColumns(indicators)


class DummyEncoder(StageEstimator):
    """Learns the levels of categorical features to create one indicator column per level."""

    max_levels = Setting(100, "a feature with more levels than this stops the fit")

    def _fit(self, df: DataFrame) -> DummyEncoderModel:
        columns = self._inputs(df)
        limit = self["max_levels"]
        levels_df = _unpivot_as_strings(df, columns, None).dropna().distinct()
        levels = _group_levels_by_column(
            levels_df.head(limit * len(columns) + 1), columns
        )
        if high_cardinality_cols := [
            name for name, values in levels.items() if len(values) > limit
        ]:
            raise ValueError(f"{high_cardinality_cols} have more than {limit} levels")
        return DummyEncoderModel(
            input_cols=columns, levels=levels, n_levels=sum(map(len, levels.values()))
        )


class TopKDummyEncoder(StageEstimator):
    """Scores every level, including rare ones, and creates indicators for only the top ``k``.

    An indicator's squared correlation with the label is derived from its level's count and label
    sum. Selecting up to ``k`` features downstream gives the same result as encoding every level.
    """

    k = Setting(10, "the number of indicators to build")
    label_col = Setting(LABEL, "the column to follow")

    def _fit(self, df: DataFrame) -> DummyEncoderModel:
        columns = self._inputs(df)
        label_col = self["label_col"]
        labelled_df = df.dropna(subset=label_col)
        n_rows, label_mean = labelled_df.agg(F.count("*"), F.avg(label_col)).first()
        n = F.count("*").cast("double")
        score = F.try_divide(
            F.sum(F.col(label_col) - label_mean) ** 2, n * (n_rows - n)
        ).alias("score")
        key_cols = ("column_name", "text_value")
        levels_df = (
            _unpivot_as_strings(labelled_df, columns, None, label_col)
            .dropna()
            .groupBy(*key_cols)
            .agg(score)
        )
        with cached(levels_df):
            n_levels = levels_df.count()
            top_levels = (
                levels_df.orderBy(F.desc_nulls_last("score"), *key_cols)
                .select(*key_cols)
                .head(self["k"])
            )
        return DummyEncoderModel(
            input_cols=columns,
            levels=_group_levels_by_column(top_levels, columns),
            n_levels=n_levels,
        )


class DummyEncoderModel(StageModel):
    """Replaces each feature with indicator columns named ``<feature>_<level>``.

    Nulls and levels without an indicator are encoded as all zeros.
    """

    levels = Setting(None, "the levels of each feature that have an indicator, as text")
    n_levels = Setting(None, "the number of levels in the training rows")

    @property
    def indicated(self) -> list[tuple[str, str]]:
        """The (feature, level) pair for each output column."""
        return [
            (name, level) for name, levels in self["levels"].items() for level in levels
        ]

    @property
    def output_cols(self) -> list[str]:
        names = [f"{name}_{level}" for name, level in self.indicated]
        # Column names are case-insensitive, so disambiguate levels such as Y and y by index.
        name_counts = Counter(name.lower() for name in names)
        return [
            name if name_counts[name.lower()] == 1 else f"{name}_{i}"
            for i, name in enumerate(names)
        ]

    def _transform(self, df: DataFrame) -> DataFrame:
        string_cols = {
            name: _cast_to_string(df, name, None) for name in self._inputs(df)
        }
        indicators = (
            indicator(string_cols[name] == level) for name, level in self.indicated
        )
        return df.withColumns(dict(zip(self.output_cols, indicators, strict=True)))


def _group_levels_by_column(
    levels: Sequence[tuple[str, str]], columns: Sequence[str]
) -> dict[str, list[str]]:
    return {
        name: sorted(level for column, level in levels if column == name)
        for name in columns
    }


def _cast_to_string(df: DataFrame, name: str, null_text: str | None) -> Column:
    value = F.col(quoted(name))
    if dict(df.dtypes)[name] == "boolean":
        value = F.when(value, "True").when(~value, "False")
    return F.coalesce(value.cast("string"), F.lit(null_text))


def _unpivot_as_strings(
    df: DataFrame, columns: Sequence[str], null_text: str | None, *id_cols: str
) -> DataFrame:
    strings_df = df.select(
        *id_cols,
        *(_cast_to_string(df, name, null_text).alias(name) for name in columns),
    )
    return strings_df.unpivot(list(id_cols), None, "column_name", "text_value")
