"""Column role inference, type casting, flag coercion and imputation for parcel attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.features.holdouts import is_late_holdout
from parcelcast.features.preparation import (
    get_attributes_by_role,
    fill_missing_with_zero,
)
from parcelcast.features.regional import AMENITY
from parcelcast.functions.flags import amenity_flag, lenient_flag, strict_flag
from parcelcast.functions.literals import array_literal, quoted
from parcelcast.ml.impute import STRATEGIES, Imputer, ImputerModel
from parcelcast.ml.pipeline import fit_stages
from parcelcast.operators.columns import (
    ROLES,
    downcast_numeric_columns,
    numeric_columns,
    rescale_columns,
    infer_column_roles,
    union_by_name,
)
from parcelcast.operators.quantiles import column_medians
from parcelcast.operators.statistics import approx_median, column_modes, column_moments
from parcelcast.schema import (
    ATTRIBUTES,
    FLAGS,
    MEASURES,
    NUMERIC_ATTRIBUTES,
    PARCEL_ID,
    LOCATION_DIVISORS,
    SALE_ID,
    TEXT_CODES,
    YEARS,
)
from parcelcast.session import cached, run_concurrently, create_lookup_df
from parcelcast.sources.tables import Tables


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attribute's name-based roles, whether it is numeric, and its non-null count."""
    snapshot = Tables(spark, data_dir).snapshot(2016)
    names = [name for name in snapshot.columns if name not in (PARCEL_ID, *TEXT_CODES)]
    numeric_cols = numeric_columns(snapshot)
    metadata = {
        "column_name": names,
        "column_no": [snapshot.columns.index(name) + 1 for name in names],
        **{
            f"is_{role}": [role in infer_column_roles(name) for name in names]
            for role in ROLES
        },
        "is_numeric": [name in numeric_cols for name in names],
    }
    counts = snapshot.selectExpr(
        f"array({', '.join(f'count({quoted(name)})' for name in names)})"
    )
    return (
        counts.select(F.posexplode(counts[0]).alias("place", "n_filled"))
        .withColumns(
            {
                name: array_literal(values)[F.col("place")]
                for name, values in metadata.items()
            }
        )
        .withColumn("column_no", F.col("column_no").cast("int"))
        .select(*metadata, "n_filled")
    )


def downcast_and_rescale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale the 2017 location columns to natural units and downcast attributes to 32 bits."""
    snapshot = Tables(spark, data_dir).snapshot(2017, ATTRIBUTES)
    return downcast_numeric_columns(
        rescale_columns(snapshot, LOCATION_DIVISORS), keep=[PARCEL_ID]
    )


def flag_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce each flag to boolean in strict and lenient modes, and add the amenity flag."""
    flag_cols = [
        coerce(F.col(flag)).alias(f"{flag}_{mode}")
        for flag in FLAGS
        for mode, coerce in (("strict", strict_flag), ("lenient", lenient_flag))
    ]
    snapshot = Tables(spark, data_dir).snapshot(2016)
    return snapshot.select(PARCEL_ID, *flag_cols, amenity_flag().alias(AMENITY))


def role_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fill the ID and tax columns of the joined sales, leaving other nulls for imputation."""
    tables = Tables(spark, data_dir)
    attributes = [*NUMERIC_ATTRIBUTES, *FLAGS]
    fill_cols = get_attributes_by_role(tables.snapshot(2016, attributes), "id", "tax")
    sales = tables.with_attributes(tables.sales(2016), 2016, attributes)
    return fill_missing_with_zero(sales, fill_cols).select(SALE_ID, *attributes)


def impute_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean, median and mode of each numeric attribute on pre-holdout sales."""
    tables = Tables(spark, data_dir)
    pre_holdout_sales = tables.sales(2016).filter(~is_late_holdout(2016))
    sales = tables.with_attributes(pre_holdout_sales, 2016, NUMERIC_ATTRIBUTES)
    with cached(sales.select(*NUMERIC_ATTRIBUTES)) as training:
        moments, medians, modes = run_concurrently(
            spark,
            lambda stat_fn: stat_fn(training, NUMERIC_ATTRIBUTES),
            [column_moments, column_medians, column_modes],
        )
    return create_lookup_df(
        spark,
        [
            (
                name,
                stats.n_values,
                stats.n_rows - stats.n_values,
                stats.mean,
                medians[name],
                modes[name],
            )
            for name, stats in moments.items()
        ],
        "column_name string, n_values bigint, n_missing bigint, "
        "mean_value double, median_value double, mode_value double",
    )


def fit_measure_imputers(tables: Tables) -> dict[str, ImputerModel]:
    """Fit one imputer per strategy on the measure columns of the 2016 sales."""
    sales = tables.with_attributes(tables.sales(2016), 2016, MEASURES)
    with cached(sales.select(*MEASURES)) as training:
        imputers = [
            Imputer(input_cols=MEASURES, strategy=strategy) for strategy in STRATEGIES
        ]
        models = fit_stages([(imputer, training) for imputer in imputers])
    return dict(zip(STRATEGIES, models, strict=True))


def impute_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the 2017 snapshot's measures with each strategy, fitted on the 2016 sales."""
    tables = Tables(spark, data_dir)
    imputed_structs = [
        F.struct(
            F.lit(strategy).alias("strategy"),
            *(F.expr(imputer.filled(name)).alias(name) for name in MEASURES),
        )
        for strategy, imputer in fit_measure_imputers(tables).items()
    ]
    return tables.snapshot(2017, MEASURES).select(
        PARCEL_ID, F.inline(F.array(*imputed_structs))
    )


def approx_column_medians(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.001
) -> DataFrame:
    """Approximate each numeric attribute's median per snapshot, to within ``rank_error``."""
    tables = Tables(spark, data_dir)

    def estimate_medians(year: int) -> DataFrame:
        summaries = [
            F.struct(
                F.lit(name).alias("column_name"),
                F.count(name).alias("n_values"),
                approx_median(F.col(name).cast("double"), rank_error).alias(
                    "median_value"
                ),
            )
            for name in NUMERIC_ATTRIBUTES
        ]
        aggregated = tables.snapshot(year).agg(F.array(*summaries).alias("summaries"))
        return aggregated.select(
            F.lit(year).alias("snapshot_year"), F.inline("summaries")
        )

    return union_by_name(map(estimate_medians, YEARS))
