"""DuckDB reference queries for :mod:`parcelcast.plans.months`."""

from parcelcast.plans.common_sql import LABELLED_SALES, each, scoring_parcels_with
from parcelcast.schema import PERIODS

MONTH_EFFECTS_WITH_STDDEV = f"""
WITH sales AS {LABELLED_SALES}
SELECT month_index, count(*) AS n_sales, avg(logerror) AS mean_logerror,
    stddev_samp(logerror) AS label_std, avg(logerror) - (SELECT avg(logerror) FROM sales) AS effect
FROM sales WHERE month_index IS NOT NULL GROUP BY month_index
"""

MONTH_EFFECTS = f"SELECT * EXCLUDE (label_std) FROM ({MONTH_EFFECTS_WITH_STDDEV})"

_PERIOD = """coalesce(level, (SELECT avg(logerror) FROM sales))
    + coalesce((SELECT effect FROM effects WHERE month_index = {0[1]}), 0) AS m{0[0]}"""
MONTH_EFFECT_FORECAST = f"""
WITH sales AS {LABELLED_SALES}, effects AS ({MONTH_EFFECTS}),
levels AS (
    SELECT regionidzip, avg(logerror) AS level
    FROM sales JOIN properties_2017 USING (parcelid) GROUP BY ALL)
SELECT parcelid, {each(_PERIOD, zip(PERIODS, [10, 11, 12, 21, 21, 21], strict=True))}
FROM {scoring_parcels_with("properties_2017")} LEFT JOIN levels USING (regionidzip)
"""

MONTH_EFFECT_BY_CITY = f"""
WITH sales AS (
    SELECT *, month(sale_date) AS month_no, coalesce(sale_date >= DATE '2017-09-15', false) AS late
    FROM {LABELLED_SALES}),
training AS (SELECT * FROM sales WHERE NOT late AND logerror > -0.4 AND logerror < 0.419),
overall AS (SELECT avg(logerror) FROM training),
months AS (SELECT month_no, avg(logerror) AS month_mean FROM training GROUP BY ALL)
SELECT regionidcity, count(*) AS n_sales, avg(abs(logerror - (FROM overall))) AS mae_mean,
    avg(abs(logerror - coalesce(month_mean, (FROM overall)))) AS mae_month
FROM sales LEFT JOIN properties_2017 USING (parcelid) LEFT JOIN months USING (month_no)
WHERE late GROUP BY regionidcity
"""
