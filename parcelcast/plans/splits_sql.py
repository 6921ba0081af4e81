"""DuckDB reference queries for :mod:`parcelcast.plans.splits` plans that use no random sampling."""

from itertools import product

from parcelcast.plans.common_sql import ALL_SALES, IS_BEFORE_CUTOFF, each

_TRIMMED = """SELECT {0[0]} AS source_year, '{0[1][0]}' AS trim_rule,
    count(*) - count(logerror) AS n_unlabelled, count(*) FILTER (logerror <= -0.4) AS n_low,
    count(*) FILTER (logerror >= {0[1][1]}) AS n_high, count(logerror) - n_low - n_high AS n_kept,
    avg(logerror) AS mean_all,
    avg(logerror) FILTER (logerror > -0.4 AND logerror < {0[1][1]}) AS mean_kept
FROM sales WHERE source_year = {0[0]}"""
TRIM_OUTLIERS = f"""
WITH sales AS {ALL_SALES}
{each(_TRIMMED, product([2016, 2017], [("range", 0.419), ("absolute", 0.4)]), " UNION ALL ")}
"""

CUTOFF_SPLIT = f"""
SELECT source_year, txn_id, parcelid, logerror, sale_date,
    if({IS_BEFORE_CUTOFF}, 'train', 'valid') AS split_name
FROM {ALL_SALES}
"""

POSITIONAL_SPLIT = """
SELECT *,
    if(split_name = 'train', ntile(3) OVER (PARTITION BY split_name ORDER BY txn_id), NULL)::INT
        AS fold
FROM (
    SELECT txn_id, row_number() OVER (ORDER BY txn_id) - 1 AS row_index,
        if(row_index < count(*) OVER () * 20000 // 90275, 'valid', 'train') AS split_name
    FROM transactions_2016)
"""
