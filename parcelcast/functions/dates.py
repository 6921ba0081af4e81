"""Calendar features, all independent of the session time zone."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelcast.functions.flags import membership_flag
from parcelcast.schema import DATE, FORECAST_MONTHS, YEARS

ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
SEASON_START = date(2015, 11, 15)
DAYS_PER_YEAR = 365.25


def parse_day(value: Column) -> Column:
    """Cast a date or a valid, strictly yyyy-MM-dd string to a date. Anything else yields null."""
    has_date_format = (F.typeof(value) == "date") | value.cast("string").rlike(
        ISO_DATE_PATTERN
    )
    return F.when(has_date_format, value.try_cast("date"))


def sale_date() -> Column:
    """Return the sale date, or null if it is missing or invalid."""
    return parse_day(F.col(DATE))


def date_literal(day: date | str) -> Column:
    """Build a date literal from a ``date`` or a yyyy-MM-dd string."""
    return F.lit(str(date.fromisoformat(str(day)))).cast("date")


def is_on_or_after(day: Column, cutoff: date | str) -> Column:
    """Check ``day >= cutoff``. Null dates yield false, so the result is safe to negate."""
    return F.coalesce(day >= date_literal(cutoff), F.lit(False))


def date_parts(day: Column) -> dict[str, Column]:
    """Extract the month, day of month, year and quarter, keyed by feature name."""
    return {
        "trans_month": F.month(day),
        "trans_day": F.dayofmonth(day),
        "trans_year": F.year(day),
        "trans_qtr": F.quarter(day),
    }


def month_index(day: Column, first_year: int = YEARS[0]) -> Column:
    """Return a continuous month index across years, where January of ``first_year`` is 1."""
    return (F.year(day) - first_year) * 12 + F.month(day)


def seasonal_features(day: Column, start: date = SEASON_START) -> dict[str, Column]:
    """Encode the time of year as cyclical sine/cosine features, so December is next to January."""
    angle = F.datediff(day, date_literal(start)) * (2 * math.pi) / DAYS_PER_YEAR
    return {"cos_season": F.cos(angle), "sin_season": F.sin(angle)}


def month_flag(day: Column, months: Sequence[int] = FORECAST_MONTHS) -> Column:
    """Return 1 if the date falls in ``months``, otherwise 0 (including for null dates)."""
    return membership_flag(F.month(day), months)
