"""SQL fragments shared by the plans' DuckDB queries. Each table is a view of the same name."""

from __future__ import annotations

from collections.abc import Iterable

from parcelcast.schema import DOUBLE_ATTRIBUTES, LINEAR_SCORES, TREE_SCORES


def each(template: str, items: Iterable, separator: str = ", ") -> str:
    """Format the template with each item as ``{0}`` and join the results."""
    return separator.join(template.format(item) for item in items)


def without_nan(table: str, columns: Iterable[str]) -> str:
    """Build a subquery that replaces NaN with null in the given columns."""
    replacements = each("if(isnan({0}), NULL, {0}) AS {0}", columns)
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def parse_date(expr: str) -> str:
    """Build an expression that parses a yyyy-MM-dd string, yielding null for invalid dates."""
    format_check = (
        rf"regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} >= '0001'"
    )
    return f"CASE WHEN {format_check} THEN try_cast({expr} AS DATE) END"


def snapshot(year: int) -> str:
    """Build a subquery for a year's parcel snapshot."""
    return without_nan(f"properties_{year}", DOUBLE_ATTRIBUTES)


def sales(year: int) -> str:
    """Build a subquery for a year's sales with ``source_year``, ``sale_date`` and ``month_index``."""
    return f"""(
        SELECT *, {year} AS source_year, {parse_date("transactiondate")} AS sale_date,
            ((year(sale_date) - 2016) * 12 + month(sale_date))::INT AS month_index
        FROM {without_nan(f"transactions_{year}", ["logerror"])})"""


def joined_sales(year: int) -> str:
    """Build a subquery that left-joins a year's sales to that year's parcel snapshot."""
    return f"(SELECT * FROM {sales(year)} LEFT JOIN {snapshot(year)} USING (parcelid))"


def scoring_parcels_with(table: str) -> str:
    """Build a subquery that left-joins the scoring template's parcels to ``table``."""
    scoring_parcels = "(SELECT parcel_id AS parcelid FROM scoring_template)"
    return f"(SELECT * FROM {scoring_parcels} LEFT JOIN {table} USING (parcelid))"


def tax_bin(training_table: str) -> str:
    """Build an expression for the assessed value's equal-width bin, fitted on ``training_table``."""
    low, high = (
        f"(SELECT {agg}(taxvaluedollarcnt) FROM {training_table})"
        for agg in ("min", "max")
    )
    edge = f"{low} + {{0}} * ({high} - {low}) / 10"
    bin_index = each(f"({edge} < taxvaluedollarcnt)::INT", range(1, 10), " + ")
    return f"(({bin_index}) * ({low} < {high})::INT)::INT"


def with_area_tax(table: str, training_table: str) -> str:
    """Build a subquery that adds the area and tax features to ``table``."""
    return f"""(
        SELECT * REPLACE (ln(if(taxvaluedollarcnt > -1, 1 + taxvaluedollarcnt, NULL))
            AS taxvaluedollarcnt)
        FROM (
            SELECT *,
                ln(if(finishedsquarefeet12 > -1, 1 + finishedsquarefeet12, NULL))
                    AS area_live_finished_log,
                bathroomcnt / nullif(calculatedfinishedsquarefeet, 0) AS bathpersqft,
                roomcnt / nullif(calculatedfinishedsquarefeet, 0) AS roompersqft,
                bedroomcnt / nullif(calculatedfinishedsquarefeet, 0) AS bedroompersqft,
                taxvaluedollarcnt / nullif(taxamount, 0) AS ratio_1,
                {tax_bin(training_table)} AS taxvaluebin
            FROM {table}))"""


def as_text(column: str, null_text: str) -> str:
    """Build an expression that converts a categorical column to a string for label encoding."""
    bool_text = (
        f"CASE {column}::TEXT WHEN 'true' THEN 'True' WHEN 'false' THEN 'False' END"
    )
    return f"coalesce(if(typeof({column}) = 'BOOLEAN', {bool_text}, {column}::TEXT), '{null_text}')"


def text_rank(column: str) -> str:
    """Build an expression that label-encodes a column by zero-based dense rank, keeping its name."""
    return (
        f"(dense_rank() OVER (ORDER BY {as_text(column, '-1')}) - 1)::INT AS {column}"
    )


ALL_SALES = f"({sales(2016)} UNION ALL {sales(2017)})"
LABELLED_SALES = f"(SELECT * FROM {ALL_SALES} WHERE logerror IS NOT NULL)"
SCORES = without_nan("prior_scores", [*TREE_SCORES.values(), *LINEAR_SCORES.values()])
IS_BEFORE_CUTOFF = "(sale_date IS NULL OR sale_date < make_date(source_year, 9, 15))"
AREA_TAX = "area_live_finished_log, bathpersqft, roompersqft, bedroompersqft, ratio_1, taxvaluebin"
AMENITY = """coalesce(garagecarcnt > 0 AND pooltypeid10 > 0
    AND airconditioningtypeid IS DISTINCT FROM 5, false)::INT AS gar_pool_ac"""
_ANGLE = "2 * pi() * (sale_date - DATE '2015-11-15') / 365.25"
SEASON = f"cos({_ANGLE}) AS cos_season, sin({_ANGLE}) AS sin_season"
