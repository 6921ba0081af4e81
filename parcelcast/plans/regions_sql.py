"""DuckDB reference queries for the exact statistics in :mod:`parcelcast.plans.regions`."""

from parcelcast.plans.common_sql import (
    AMENITY,
    IS_BEFORE_CUTOFF,
    SEASON,
    each,
    joined_sales,
    snapshot,
)
from parcelcast.schema import REGION_LEVELS


def _over_region(aggregate: str, level: str) -> str:
    return f"if(regionid{level} IS NULL, NULL, {aggregate} OVER (PARTITION BY regionid{level}))"


_COUNTS = f"""{_over_region("count(*)", "zip")} AS zip_count,
    {_over_region("count(*)", "city")} AS city_count"""
_MEDIANS = {
    "med_area": "median(calculatedfinishedsquarefeet)",
    "med_year": "median(yearbuilt)",
    "med_lat": "median(latitude)",
    "med_long": "median(longitude)",
}

REGION_COUNTS = f"""
SELECT parcelid, {_COUNTS},
    count(regionidzip) OVER () AS zip_filled, count(regionidcity) OVER () AS city_filled
FROM properties_2017
"""

NEIGHBORHOOD_MEDIANS = f"""
SELECT regionidneighborhood, count(*) AS n_parcels, {each("{0[1]} AS {0[0]}", _MEDIANS.items())}
FROM {snapshot(2017)} WHERE regionidneighborhood IS NOT NULL GROUP BY ALL
"""

_LABEL_STDDEV = """SELECT source_year, '{0}' AS region_level, regionid{0} AS region_id,
    count(*) AS n_sales, stddev_samp(logerror) AS label_std
FROM training WHERE region_id IS NOT NULL GROUP BY ALL"""
REGION_LABEL_STDDEV = f"""
WITH training AS (
    SELECT * FROM ({joined_sales(2016)} UNION ALL {joined_sales(2017)})
    WHERE logerror IS NOT NULL AND {IS_BEFORE_CUTOFF})
{each(_LABEL_STDDEV, REGION_LEVELS, " UNION ALL ")}
"""

_SUMMARY = """count({0}) AS {0}_count, avg({0}) AS {0}_mean, median({0}) AS {0}_median,
    stddev_samp({0}) AS {0}_std"""
GROUP_SUMMARY_STAGE = f"""
SELECT * FROM (SELECT parcelid, regionidcity FROM properties_2017)
LEFT JOIN (
    SELECT regionidcity, {each(_SUMMARY, ["logerror", "taxamount"])}
    FROM {joined_sales(2016)} GROUP BY ALL) USING (regionidcity)
"""

_TRAINING_LABEL_STDDEV = f"stddev_samp(if({IS_BEFORE_CUTOFF}, logerror, NULL))"
REGIONAL_FEATURES = f"""
SELECT txn_id, {_COUNTS},
    {", ".join(f"{_over_region(expr, 'neighborhood')} AS {name}" for name, expr in _MEDIANS.items())},
    {_over_region(_TRAINING_LABEL_STDDEV, "zip")} AS zip_std, {_over_region(_TRAINING_LABEL_STDDEV, "city")} AS city_std,
    {_over_region(_TRAINING_LABEL_STDDEV, "neighborhood")} AS hood_std, {AMENITY}, {SEASON}
FROM {joined_sales(2016)}
"""
