"""DuckDB SQL equivalents of :mod:`parcelcast.plans.datasets`."""

from parcelcast.plans.common_sql import (
    AREA_TAX,
    each,
    joined_sales,
    sales,
    snapshot,
    text_rank,
    scoring_parcels_with,
    with_area_tax,
)
from parcelcast.schema import (
    ASSESSED_TAXES,
    ATTRIBUTES,
    CATEGORICAL_ATTRIBUTES,
    DOUBLE_ATTRIBUTES,
    NUMERIC_ATTRIBUTES,
    PERIODS,
)

_ATTRIBUTES = ", ".join(ATTRIBUTES)

JOIN_ATTRIBUTES = f"""
SELECT txn_id, parcelid, logerror, transactiondate,
    coalesce(parcelid IN (SELECT parcelid FROM properties_2016), false) AS matched, {_ATTRIBUTES}
FROM {joined_sales(2016)}
"""

SNAPSHOT_OVERLAY = f"""
SELECT newer.* REPLACE ({each("older.{0} AS {0}", ASSESSED_TAXES)})
FROM {snapshot(2017)} AS newer LEFT JOIN {snapshot(2016)} AS older USING (parcelid)
"""

TWO_YEAR_TRAINING_SET = f"""
SELECT source_year, txn_id, parcelid, logerror, month_index, {_ATTRIBUTES}
FROM (
    SELECT * REPLACE (latitude / 1e6 AS latitude, longitude / 1e6 AS longitude,
        censustractandblock / 1e12 AS censustractandblock)
    FROM (
        SELECT * FROM {sales(2016)} LEFT JOIN ({SNAPSHOT_OVERLAY}) USING (parcelid)
        UNION ALL {joined_sales(2017)}))
"""

SCORING_SCENARIOS = f"""
SELECT parcelid, strftime(transactiondate, '%Y%m') AS period_name, transactiondate,
    year(transactiondate)::INT AS trans_year, month(transactiondate)::INT AS trans_month,
    1 AS trans_day, 4 AS trans_qtr, trans_year - yearbuilt AS sold_after_build, {_ATTRIBUTES}
FROM (
    SELECT *, unnest([{each("DATE '{0}'", PERIODS.values())}]) AS transactiondate
    FROM {scoring_parcels_with(snapshot(2016))})
"""

LINEAR_MODEL_INPUTS = f"""
SELECT txn_id, logerror, {each("coalesce({0}, -1)::DOUBLE AS {0}", NUMERIC_ATTRIBUTES)},
    {each("coalesce({0}(sale_date), -1)::INT AS transactiondate_{0}", ["quarter", "year", "month"])}
FROM {joined_sales(2016)}
"""


def _median_filled(keep_cols: str, table: str) -> str:
    numeric_cols = [name for name in NUMERIC_ATTRIBUTES if name != "fireplacecnt"]
    impute_exprs = each(
        "coalesce({0}, (SELECT median({0}::DOUBLE) FROM training)) AS {0}", numeric_cols
    )
    return f"""
    WITH parcels AS (
        SELECT * REPLACE ({each("{0}::FLOAT::DOUBLE AS {0}", DOUBLE_ATTRIBUTES)})
        FROM {snapshot(2016)}),
    training AS MATERIALIZED (
        SELECT * FROM {sales(2016)} LEFT JOIN parcels USING (parcelid) WHERE logerror IS NOT NULL),
    filled AS (SELECT * REPLACE ({impute_exprs}) FROM {table})
    SELECT {keep_cols}, {each("{0}::FLOAT AS {0}", numeric_cols)},
        (hashottuborspa IS TRUE)::FLOAT AS hashottuborspa, 0::FLOAT AS taxdelinquencyflag,
        {each("{0}::FLOAT AS {0}", AREA_TAX.split(", "))}
    FROM {with_area_tax("filled", "training")}"""


PREPARE_MEDIAN_FILLED = _median_filled("txn_id, logerror", "training")
PREPARE_SCORING_MATRIX = _median_filled("parcelid", scoring_parcels_with("parcels"))

_ENCODED_PARCELS_AND_TRIMMED_SALES = f"""
WITH parcels AS (
    SELECT parcelid, {each("coalesce({0}, -1) AS {0}", NUMERIC_ATTRIBUTES)},
        {", ".join(map(text_rank, CATEGORICAL_ATTRIBUTES))}
    FROM {snapshot(2016)}),
kept AS MATERIALIZED (
    SELECT * FROM {sales(2016)} LEFT JOIN parcels USING (parcelid)
    WHERE logerror > -0.4 AND logerror < 0.419)"""

PREPARE_SENTINEL_PARCELS = f"""{_ENCODED_PARCELS_AND_TRIMMED_SALES}
SELECT parcelid, {_ATTRIBUTES}, {AREA_TAX} FROM {with_area_tax("parcels", "kept")}
"""

PREPARE_SENTINEL_ENCODED = f"""{_ENCODED_PARCELS_AND_TRIMMED_SALES}
SELECT txn_id, logerror, {_ATTRIBUTES}, {AREA_TAX}, (SELECT avg(logerror) FROM kept) AS y_mean
FROM {with_area_tax("kept", "kept")}
"""
