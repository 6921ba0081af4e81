"""DuckDB SQL equivalents of :mod:`parcelcast.plans.checks`."""

from parcelcast.plans.checks import JOB_INPUTS
from parcelcast.plans.common_sql import SCORES, each, snapshot
from parcelcast.schema import ATTRIBUTES, PERIODS

_OVERVIEW = """SELECT '{0}' AS table_name, count(*) AS n_rows,
    (SELECT count(*) FROM (DESCRIBE {0}))::INT AS n_columns,
    coalesce(array_to_string(min(first_column, 5), ','), '') AS first_keys
FROM {0} AS renamed(first_column)"""
TABLE_OVERVIEW = each(_OVERVIEW, JOB_INPUTS, " UNION ALL ")

CHECK_OUTPUT_SHAPE = f"""
SELECT count(parcel_id) AS template_rows,
    (SELECT count(*) FROM (DESCRIBE scoring_template))::INT AS template_columns,
    count(parcelid) AS forecast_rows, 7 AS forecast_columns,
    template_rows = forecast_rows
        AND (SELECT count(*) FROM (DESCRIBE scoring_template)) = 7 AS same_shape,
    count(*) - forecast_rows AS n_missing, count(*) - template_rows AS n_extra,
    count(parcelid) FILTER ({each("linear_{0} IS NULL", PERIODS, " OR ")}) AS n_incomplete
FROM scoring_template FULL JOIN {SCORES} ON parcel_id = parcelid
"""

_DIFFERENCES = """SELECT '{0}' AS column_name,
    count(*) FILTER (a.parcelid = b.parcelid) AS n_both,
    count(*) - count(b.parcelid) AS n_only_2016, count(*) - count(a.parcelid) AS n_only_2017,
    count(*) FILTER (a.parcelid = b.parcelid AND a.{0} IS DISTINCT FROM b.{0}) AS n_different,
    n_different + n_only_2016 + n_only_2017 = 0 AS is_equal
FROM a FULL JOIN b ON a.parcelid = b.parcelid"""
CHECK_SNAPSHOTS_EQUAL = f"""
WITH a AS {snapshot(2016)}, b AS {snapshot(2017)} {each(_DIFFERENCES, ATTRIBUTES, " UNION ALL ")}
"""
