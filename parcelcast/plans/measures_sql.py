"""DuckDB reference queries for :mod:`parcelcast.plans.measures` plans that need no eigenvectors."""

from parcelcast.plans.common_sql import each, joined_sales, snapshot
from parcelcast.schema import MEASURES

_TRAINING = (
    f"MATERIALIZED (SELECT * FROM {joined_sales(2016)} WHERE logerror IS NOT NULL)"
)

_CENTRED = "coalesce({0} - (SELECT avg({0}) FROM training), 0)"
_DEVIATION = (
    "(SELECT if(min({0}) < max({0}), stddev_pop(" + _CENTRED + "), 1) FROM training)"
)
STANDARD_SCALE = f"""
WITH training AS {_TRAINING}
SELECT parcelid, {each(_CENTRED + " / " + _DEVIATION + " AS {0}", MEASURES)} FROM {snapshot(2017)}
"""

_FILLED = """SELECT {0[0]} AS column_no, '{0[1]}' AS column_name, logerror,
    coalesce({0[1]}, median({0[1]}) OVER ()) AS x FROM training"""
SELECT_K_BEST = f"""
WITH training AS {_TRAINING},
cells AS (
    SELECT *, avg(x) OVER (PARTITION BY column_no) AS overall,
        avg(x) OVER (PARTITION BY column_no, logerror) AS of_class
    FROM ({each(_FILLED, enumerate(MEASURES), " UNION ALL ")})),
sums AS (
    SELECT column_no, column_name, count(*) AS n, count(DISTINCT logerror) AS classes,
        min(x) < max(x) AS varies, pow(corr(x, logerror), 2) AS r2,
        sum(pow(of_class - overall, 2)) AS between_classes, sum(pow(x - of_class, 2)) AS inside
    FROM (VALUES {each("{0}", enumerate(MEASURES))}) AS measures(column_no, column_name)
    LEFT JOIN cells USING (column_no, column_name) GROUP BY ALL),
scores AS (
    SELECT column_no, column_name, if(varies, (n - 2) * r2 / nullif(1 - r2, 0), NULL) AS f_score,
        if(varies, between_classes / nullif(classes - 1, 0)
            / nullif(inside / nullif(n - classes, 0), 0), NULL) AS anova_f
    FROM sums)
SELECT *, place <= 5 AS selected
FROM (
    SELECT column_name, f_score, anova_f,
        row_number() OVER (ORDER BY f_score DESC NULLS LAST, column_no)::INT AS place
    FROM scores)
"""
