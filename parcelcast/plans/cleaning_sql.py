"""DuckDB SQL equivalents of :mod:`parcelcast.plans.cleaning`."""

from parcelcast.plans.common_sql import (
    AMENITY,
    IS_BEFORE_CUTOFF,
    each,
    joined_sales,
    snapshot,
)
from parcelcast.schema import (
    DOUBLE_ATTRIBUTES,
    FLAGS,
    LONG_ATTRIBUTES,
    MEASURES,
    NUMERIC_ATTRIBUTES,
    TAX_COLUMNS,
)

_LENIENT_FLAG = (
    "coalesce(lower(trim({0}::TEXT, ' ')) IN ('y', 'yes', 't', 'true', '1'), false)"
)
_MODE = "(SELECT {0} FROM training WHERE {0} NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"
_COLUMN_PROFILE = """SELECT '{0[1]}' AS column_name, {0[0]} AS column_no,
    typeof(min({0[1]})) IN ('DOUBLE', 'BIGINT') AS is_numeric, count({0[1]}) AS n_filled
FROM parcels"""

COLUMN_ROLES = f"""
WITH parcels AS {snapshot(2016)}
SELECT column_name, column_no,
    regexp_matches(column_name, 'id|flag|has|^fips$') AS is_id,
    regexp_matches(column_name, 'cnt|year|nbr|number') AS is_count,
    column_name LIKE '%tax%' AND column_name NOT LIKE '%flag%' AS is_tax,
    regexp_matches(column_name, 'census|tude|error') AS is_excluded,
    NOT (is_id OR is_count OR is_tax OR is_excluded) AS is_continuous,
    is_numeric, n_filled
FROM ({each(_COLUMN_PROFILE, enumerate([*NUMERIC_ATTRIBUTES, *FLAGS], start=2), " UNION ALL ")})
"""

DOWNCAST_AND_RESCALE = f"""
SELECT * REPLACE (
    {each("try_cast(if(isfinite({0}), {0}, NULL) AS FLOAT) AS {0}", DOUBLE_ATTRIBUTES)},
    {each("try_cast({0} AS INT) AS {0}", LONG_ATTRIBUTES)})
FROM (
    SELECT * REPLACE (latitude / 1e6 AS latitude, longitude / 1e6 AS longitude,
        censustractandblock / 1e12 AS censustractandblock)
    FROM {snapshot(2017)})
"""

_STRICT_FLAG = "coalesce(typeof({0}) = 'BOOLEAN' AND {0}::TEXT = 'true', false)"
FLAG_COERCION = f"""
SELECT parcelid, {each(_STRICT_FLAG + " AS {0}_strict, " + _LENIENT_FLAG + " AS {0}_lenient", FLAGS)},
    {AMENITY}
FROM {snapshot(2016)}
"""

ROLE_ZERO_FILL = f"""
SELECT * REPLACE (
    {each("coalesce({0}, 0) AS {0}", [*TAX_COLUMNS, *LONG_ATTRIBUTES])},
    {each(_LENIENT_FLAG + " AS {0}", FLAGS)})
FROM (SELECT txn_id, {each("{0}", [*NUMERIC_ATTRIBUTES, *FLAGS])} FROM {joined_sales(2016)})
"""

_STATISTICS = f"""SELECT '{{0}}' AS column_name, count({{0}}) AS n_values,
    count(*) - count({{0}}) AS n_missing, avg({{0}}::DOUBLE) AS mean_value,
    median({{0}}::DOUBLE) AS median_value, {_MODE}::DOUBLE AS mode_value FROM training"""
IMPUTE_STATISTICS = f"""
WITH training AS MATERIALIZED (SELECT * FROM {joined_sales(2016)} WHERE {IS_BEFORE_CUTOFF})
{each(_STATISTICS, NUMERIC_ATTRIBUTES, " UNION ALL ")}
"""

IMPUTE_APPLY = f"""
WITH training AS MATERIALIZED {joined_sales(2016)}, parcels AS {snapshot(2017)}
SELECT parcelid, 'mean' AS strategy,
    {each("coalesce({0}, (SELECT avg({0}) FROM training)) AS {0}", MEASURES)} FROM parcels
UNION ALL
SELECT parcelid, 'median',
    {each("coalesce({0}, (SELECT median({0}) FROM training))", MEASURES)} FROM parcels
UNION ALL
SELECT parcelid, 'mode', {each("coalesce({0}, " + _MODE + ")", MEASURES)} FROM parcels
"""
