"""DuckDB SQL equivalents of :mod:`parcelcast.plans.encoding`."""

from itertools import product

from parcelcast.plans.common_sql import (
    as_text,
    each,
    joined_sales,
    snapshot,
    tax_bin,
    text_rank,
    scoring_parcels_with,
)
from parcelcast.schema import CATEGORICAL_ATTRIBUTES


def _label_mapping_sql(null_text: str, count_exprs: str) -> str:
    unpivoted = " UNION ALL ".join(
        f"SELECT *, '{name}' AS column_name, {as_text(name, null_text)} AS text_value FROM inputs"
        for name in CATEGORICAL_ATTRIBUTES
    )
    return f"""
    SELECT column_name, text_value,
        (row_number() OVER (PARTITION BY column_name ORDER BY text_value) - 1)::INT AS code,
        {count_exprs}
    FROM ({unpivoted}) GROUP BY column_name, text_value"""


LABEL_ENCODE = f"""
SELECT parcelid, {", ".join(map(text_rank, CATEGORICAL_ATTRIBUTES))} FROM properties_2016
"""

LABEL_ENCODING_MAPPINGS = f"WITH inputs AS (FROM properties_2016) {_label_mapping_sql('-1', 'count(*) AS n_rows')}"

_COUNTS = each(
    "count(*) FILTER (source = '{0}') AS n_{0}", ["train", "score_2016", "score_2017"]
)
LABEL_ENCODE_SHARED = f"""
WITH inputs AS (
    SELECT 'train' AS source, * FROM {joined_sales(2016)}
    UNION ALL BY NAME SELECT 'train' AS source, * FROM {joined_sales(2017)}
    UNION ALL BY NAME SELECT 'score_2016' AS source, * FROM {scoring_parcels_with(snapshot(2016))}
    UNION ALL BY NAME SELECT 'score_2017' AS source, * FROM {scoring_parcels_with(snapshot(2017))})
{_label_mapping_sql("nan", _COUNTS)}
"""

TAX_BIN_DUMMIES = f"""
WITH sold AS MATERIALIZED {joined_sales(2016)}
SELECT *, {each("(taxvaluebin IS NOT DISTINCT FROM {0})::INT AS taxvaluebin_{0}", range(10))}
FROM (SELECT parcelid, {tax_bin("sold")} AS taxvaluebin FROM {snapshot(2017)})
"""

_CODES = ("pooltypeid10", "airconditioningtypeid", "buildingclasstypeid")
ONE_HOT_FIXED = f"""
SELECT parcelid,
    {each("(coalesce({0[0]}, 0) = {0[1]})::INT AS {0[0]}_{0[1]}", product(_CODES, range(5)))},
    {each("(coalesce({0}, 0) NOT BETWEEN 0 AND 4)::INT", _CODES, " + ")} AS n_out_of_range
FROM properties_2016
"""
