"""DuckDB reference queries for :mod:`parcelcast.plans.scores`."""

from parcelcast.plans.common_sql import (
    LABELLED_SALES,
    SCORES,
    each,
    scoring_parcels_with,
)
from parcelcast.plans.ingest_sql import INGEST_TRANSACTIONS_CSV
from parcelcast.schema import PERIODS, TREE_SCORES

_PAIR_BLEND = "(0.8083 * depth5_score + 0.1917 * depth6_score)"

_BLEND = (
    "0.684 * depth_blend + 0.3104 * binned_score + 0.055 * linear_{0} + 0.0056 * 0.0115"
)
BLEND_ENSEMBLE = f"""
SELECT parcelid, {_PAIR_BLEND} AS depth_blend, {each("round(" + _BLEND + ", 4) + 0 AS m{0}", PERIODS)}
FROM {scoring_parcels_with(SCORES)}
"""

_ERROR_METRICS = """SELECT {0[0]} AS source_year, '{0[1]}' AS model, count({0[1]}_score) AS n_scored,
    count(*) - n_scored AS n_unscored, avg(abs(logerror - {0[1]}_score)) AS mae
FROM scored WHERE source_year = {0[0]}"""
_YEAR_MODEL_PAIRS = [
    (year, model)
    for year in (2016, 2017)
    for model in (*TREE_SCORES, "pair", "constant")
]
SCORE_ERRORS = f"""
WITH scored AS (
    SELECT *, {_PAIR_BLEND} AS pair_score, 0.0115e0 AS constant_score
    FROM {LABELLED_SALES} LEFT JOIN {SCORES} USING (parcelid))
{each(_ERROR_METRICS, _YEAR_MODEL_PAIRS, " UNION ALL ")}
"""

FORECAST_ERROR_BY_MONTH = f"""
WITH pooled AS (
    SELECT parcelid, logerror, sale_date FROM {LABELLED_SALES}
    UNION ALL
    SELECT parcelid, logerror, transactiondate FROM ({INGEST_TRANSACTIONS_CSV})
    WHERE logerror IS NOT NULL),
scored AS (
    SELECT logerror, strftime(sale_date, '%Y%m') AS period_name,
        CASE period_name {each("WHEN '{0}' THEN linear_{0}", PERIODS, " ")} END AS prediction
    FROM pooled LEFT JOIN {SCORES} USING (parcelid))
SELECT period_name, count(prediction) AS n_scored, count(logerror) - n_scored AS n_unscored,
    avg(abs(logerror - prediction)) AS mae, avg(prediction - logerror) AS bias
FROM (VALUES {each("('{0}')", PERIODS)}) AS periods(period_name)
LEFT JOIN scored USING (period_name)
GROUP BY period_name
"""


def _calibration(condition: str) -> str:
    pairs_template = "SELECT '{0}' AS model, logerror AS y, {0}_score AS p FROM scored"
    return f"""
    WITH scored AS (
        SELECT * FROM {LABELLED_SALES} JOIN {SCORES} USING (parcelid) WHERE {condition}),
    pairs AS ({each(pairs_template, TREE_SCORES, " UNION ALL ")}),
    factors AS (
        SELECT model, min(ratio) AS factor
        FROM (
            SELECT model, y / p AS ratio FROM pairs WHERE p <> 0
            QUALIFY sum(abs(p)) OVER (PARTITION BY model ORDER BY y / p)
                >= sum(abs(p)) OVER (PARTITION BY model) / 2)
        GROUP BY model),
    damped AS (
        SELECT model, factor, if(factor > 0, pow(factor, 0.3), 1) AS damped_factor
        FROM (VALUES {each("('{0}')", TREE_SCORES)}) AS models(model)
        LEFT JOIN factors USING (model))
    SELECT model, count(p) AS n_sales, factor, damped_factor, avg(abs(y - p)) AS mae_raw,
        avg(abs(y - factor * p)) AS mae_scaled, avg(abs(y - damped_factor * p)) AS mae_damped
    FROM damped LEFT JOIN pairs USING (model)
    GROUP BY model, factor, damped_factor"""


LAD_SCALE_FACTOR = (
    f"SELECT model, n_sales, factor, mae_scaled FROM ({_calibration('true')})"
)
DAMPED_CALIBRATION = _calibration(
    "source_year = 2016 AND sale_date >= DATE '2016-09-15'"
)

_FOUR, _FIVE = (
    f"coalesce(printf('%.{decimals}f', linear_{{0}}), '')" for decimals in (4, 5)
)
EXPORT_FORECAST_CSV = f"""
SELECT parcelid, concat_ws(',', parcelid, {each(_FOUR, PERIODS)}) AS line_4,
    concat_ws(',', parcelid, {each(_FIVE, PERIODS)}) AS line_5
FROM {scoring_parcels_with(SCORES)}
"""
