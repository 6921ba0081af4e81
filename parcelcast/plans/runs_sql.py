"""DuckDB reference queries for :mod:`parcelcast.plans.runs`."""

from parcelcast.plans.common_sql import each, without_nan
from parcelcast.plans.ingest_sql import safe_cast
from parcelcast.plans.runs import SETTINGS, TRACKED_SETTINGS

LAST_VALUE = "arg_max_null(setting_value, seq) FILTER (setting = '{0}') AS {0}"

RUN_RECORD_PIVOT = f"""
SELECT run_id, {each(LAST_VALUE, SETTINGS)}, count(DISTINCT setting) AS n_settings
FROM run_entries GROUP BY run_id
"""

_DOUBLES = (
    "minorsamprate",
    "majorredrate",
    "traintestmonths",
    "trainelsemonths",
    "cvacc",
)
_TYPES = {
    "coresused": "int",
    **dict.fromkeys(
        ["oversamptestmonths", "undersampelsemonths", "grid_search"], "boolean"
    ),
    **dict.fromkeys(_DOUBLES, "double"),
}
RUN_LOG_APPEND = f"""
SELECT run_id, {", ".join(f"{safe_cast(name, _TYPES.get(name, 'string'))} AS {name}" for name in SETTINGS)},
    true AS is_new
FROM ({RUN_RECORD_PIVOT}) ANTI JOIN run_log USING (run_id)
UNION ALL BY NAME
SELECT *, false AS is_new FROM {without_nan("run_log", _DOUBLES)}
"""

_JOINED_LIST = (
    "if({0} IS NULL, NULL, coalesce(list_aggregate({0}, 'string_agg', ', '), ''))"
)
_FORMATTED_TIMESTAMP = "strftime(make_timestamp(floor({0})::BIGINT * 1000000), '{1}')"
_FORMATTED_DURATION = (
    "printf('%d:%02d:%02d', if({0} >= 0, {0} // 3600, NULL), {0} // 60 % 60, {0} % 60)"
)
_TIMES = ("grid_start", "grid_end", "fit_start", "fit_end")
RUN_RECORD_RENDER = f"""
SELECT DISTINCT run_id, {_JOINED_LIST.format("funcs")} AS funcsused,
    {_JOINED_LIST.format("drop_cols")} AS colsdrop, {_JOINED_LIST.format("test_months")} AS testmonths,
    {_JOINED_LIST.format("settings")} AS paramsused,
    {_FORMATTED_TIMESTAMP.format("grid_start", "%Y-%m-%d %H:%M:%S")} AS starttimegrid,
    {_FORMATTED_DURATION.format("grid_seconds")} AS timeelapsedgrid,
    {_FORMATTED_TIMESTAMP.format("fit_start", "%Y-%m-%d %H:%M:%S")} AS starttime,
    {_FORMATTED_DURATION.format("fit_seconds")} AS timeelapsed,
    {_FORMATTED_TIMESTAMP.format("fit_start", "%Y%m%d_%H%M%S")} AS stamp, round(mae, 5) AS cvacc
FROM (
    SELECT *, floor(grid_end - grid_start)::BIGINT AS grid_seconds,
        floor(fit_end - fit_start)::BIGINT AS fit_seconds,
        [pair[2] FOR pair IN list_sort([
            [p.param, p.param || ' = ' || coalesce(p.param_value, 'None')]
            FOR p IN params IF p.param IS NOT NULL])] AS settings
    FROM {without_nan("run_records", [*_TIMES, "mae"])})
"""

_FORWARD_BACKWARD_FILL = """
    last_value(if(setting = '{0}', setting_value, NULL) IGNORE NULLS) OVER so_far AS {0}_forward,
    first_value(if(setting = '{0}', setting_value, NULL) IGNORE NULLS) OVER to_come AS {0}_backward,
    coalesce({0}_forward, {0}_backward) AS {0}_filled"""
RUN_ENTRIES_FILL = f"""
SELECT run_id, seq, {each(_FORWARD_BACKWARD_FILL, TRACKED_SETTINGS)}
FROM (SELECT DISTINCT * FROM run_entries)
WINDOW so_far AS (PARTITION BY run_id ORDER BY seq ROWS UNBOUNDED PRECEDING),
    to_come AS (PARTITION BY run_id ORDER BY seq ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
"""

BEST_LOGGED_RUNS = """
SELECT run_id, model, row_number() OVER (PARTITION BY model ORDER BY cvacc, run_id)::INT AS place,
    paramsused, cvacc, count(*) OVER (PARTITION BY model) AS n_runs
FROM run_log WHERE NOT isnan(cvacc)
QUALIFY place <= 5
"""
