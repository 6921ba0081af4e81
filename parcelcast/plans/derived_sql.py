"""DuckDB SQL equivalents of :mod:`parcelcast.plans.derived`."""

from itertools import combinations_with_replacement

from parcelcast.plans.common_sql import (
    ALL_SALES,
    AREA_TAX,
    SEASON,
    each,
    joined_sales,
    sales,
    snapshot,
    with_area_tax,
)
from parcelcast.schema import TAX_COLUMNS

_MONTH_FLAG = "coalesce(month(sale_date) >= 10, false)::INT AS month_flag"

AREA_TAX_FEATURES = f"""
WITH parcels AS MATERIALIZED {snapshot(2017)}
SELECT parcelid, {AREA_TAX}, taxvaluedollarcnt FROM {with_area_tax("parcels", "parcels")}
"""

CALENDAR_FEATURES = f"""
SELECT source_year, txn_id, sale_date,
    year(sale_date)::INT AS trans_year, month(sale_date)::INT AS trans_month,
    day(sale_date)::INT AS trans_day, quarter(sale_date)::INT AS trans_qtr,
    month_index, {SEASON}, {_MONTH_FLAG}
FROM {ALL_SALES}
"""

FEATURE_CHAIN = f"""
WITH sold AS MATERIALIZED {joined_sales(2016)}
SELECT txn_id, month(sale_date)::INT AS trans_month, day(sale_date)::INT AS trans_day,
    year(sale_date)::INT AS trans_year, quarter(sale_date)::INT AS trans_qtr,
    {AREA_TAX}, taxvaluedollarcnt, year(sale_date) - yearbuilt AS sold_after_build
FROM {with_area_tax("sold", "sold")}
"""

CUSTOM_STAGE_CHAIN = f"""
SELECT parcelid, {each("ln(if({0} > -1, 2 * {0} + 2, NULL)) AS {0}", TAX_COLUMNS)}
FROM {snapshot(2017)}
"""

APPLY_SCALAR_FUNCTION = f"""
SELECT txn_id, (sale_date - DATE '0001-01-01' + 1)::INT AS day_ordinal, {_MONTH_FLAG}
FROM {sales(2017)}
"""

_PAIRS = combinations_with_replacement(range(1, 6), 2)
POLYNOMIAL_FEATURES = f"""
SELECT *, {each("x{0[0]} * x{0[1]} AS x{0[0]}_x{0[1]}", _PAIRS)}
FROM (
    SELECT parcelid, 1e0 AS bias,
        {each("coalesce({0[1]}, 0) AS x{0[0]}", enumerate(TAX_COLUMNS, start=1))}
    FROM {snapshot(2016)})
"""
