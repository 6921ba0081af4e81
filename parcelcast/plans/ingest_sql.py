"""DuckDB SQL equivalents of :mod:`parcelcast.plans.ingest`."""

from collections.abc import Mapping

from parcelcast.plans.common_sql import parse_date, each
from parcelcast.schema import DELIVERED_SALE_TYPES, SNAPSHOT_TYPES

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|),'
_TYPE_PATTERNS = {
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
    "boolean": "[tT][rR][uU][eE]|[fF][aA][lL][sS][eE]",
}
_TYPE_PATTERNS["int"] = _TYPE_PATTERNS["bigint"]


def safe_cast(expr: str, dtype: str) -> str:
    """Build an expression that casts a string to ``dtype``, yielding null for malformed values."""
    if dtype in ("string", "date"):
        return expr if dtype == "string" else parse_date(expr)
    cast_expr = f"try_cast({expr} AS {dtype})"
    finite_check = f" AND isfinite({cast_expr})" if dtype == "double" else ""
    return f"CASE WHEN regexp_full_match({expr}, '{_TYPE_PATTERNS[dtype]}'){finite_check} THEN {cast_expr} END"


def _split_lines(table: str) -> str:
    return f"""
    lines AS (
        SELECT DISTINCT file_name, line_no, regexp_replace(line, '\\r$', '') AS line FROM {table}),
    split AS MATERIALIZED (
        SELECT *, CASE WHEN regexp_full_match(line || ',', '({_CSV_FIELD_PATTERN})*') THEN list_transform(
            regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN}', 1),
            lambda c: if(c LIKE '"%', replace(c[2:-2], '""', '"'), c)) END AS cells
        FROM lines),
    headers AS (SELECT file_name, cells AS header FROM split WHERE line_no = 1),
    body AS (
        SELECT * FROM split LEFT JOIN headers USING (file_name) WHERE line_no > 1 AND line <> '')"""


def _validate_lines(table: str, schema: Mapping[str, str]) -> str:
    cast_exprs = ", ".join(
        f"{safe_cast(f'{name}_text', dtype)} AS {name}"
        for name, dtype in schema.items()
    )
    header_check = each(
        "len(list_filter(header, lambda c: c = '{0}')) = 1", schema, " AND "
    )
    return f"""
    WITH {_split_lines(table)},
    texts AS (
        SELECT *, {each("nullif(cells[list_position(header, '{0}')], '') AS {0}_text", schema)}
        FROM body),
    judged AS (
        SELECT *, CASE
            WHEN ({header_check}) IS NOT TRUE THEN 'bad_header'
            WHEN len(cells) IS DISTINCT FROM len(header) THEN 'bad_shape'
            WHEN {each("{0}_text IS NOT NULL AND {0} IS NULL", schema, " OR ")} THEN 'bad_value'
            ELSE 'ok' END AS status
        FROM (SELECT *, {cast_exprs} FROM texts))
    SELECT file_name, line_no, status, {each("if(status = 'ok', {0}, NULL) AS {0}", schema)}
    FROM judged"""


INGEST_TRANSACTIONS_CSV = _validate_lines("transaction_lines", DELIVERED_SALE_TYPES)

INGEST_PROPERTIES_CSV = f"""
SELECT * EXCLUDE (status) FROM ({_validate_lines("property_lines", SNAPSHOT_TYPES)})
WHERE parcelid IS NOT NULL
"""

INFER_CSV_SCHEMA = f"""
WITH {_split_lines("property_lines")},
names AS (
    SELECT file_name, generate_subscripts(header, 1)::INT AS column_no,
        unnest(header) AS column_name
    FROM headers),
cells AS (
    SELECT file_name, generate_subscripts(cells, 1) AS column_no, unnest(cells) AS cell
    FROM body WHERE len(cells) = len(header))
SELECT file_name, names.column_no, column_name,
    CASE count(nullif(cell, ''))
        WHEN 0 THEN 'double'
        WHEN count({safe_cast("cell", "bigint")}) THEN 'long'
        WHEN count({safe_cast("cell", "double")}) THEN 'double'
        WHEN count({safe_cast("cell", "boolean")}) THEN 'boolean'
        ELSE 'string' END AS inferred_type,
    count(nullif(cell, '')) AS n_values, count(*) FILTER (cell = '') AS n_missing
FROM names LEFT JOIN cells USING (file_name, column_no)
GROUP BY ALL
"""
