"""Column expressions for parsing strings into typed values and formatting values as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelcast.functions.dates import parse_day
from parcelcast.functions.numeric import finite_or_null

# Spark's casts also accept padding, "NaN", "1d", "yes" and more, so validate the format first.
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
BOOLEAN_PATTERN = r"(?i)\A(?:true|false)\z"

# A CSV field is either quoted, with quotes escaped as "", or does not start with a quote.
CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'

SECONDS_PER_DAY = 86_400
# Epoch seconds at the start of year 1 and the end of year 9999.
EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_800)
LIST_SEPARATOR = ", "


def parse_as(text: Column, data_type: str) -> Column:
    """Strictly parse a string as the given SQL type, returning null for malformed input."""
    if data_type == "string":
        return text
    if data_type == "date":
        return parse_day(text)
    if data_type in ("int", "bigint"):
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))
    if data_type == "double":
        return F.when(
            text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast(data_type))
        )
    if data_type == "boolean":
        return F.when(text.rlike(BOOLEAN_PATTERN), text.try_cast(data_type))
    raise ValueError(f"cannot read text as {data_type}")


def strip_carriage_return(line: Column) -> Column:
    """Strip a single trailing carriage return, if present."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def csv_cells(line: Column) -> Column:
    """Split a CSV line into unquoted fields, returning null if a quote is unclosed.

    Avoids ``from_csv``, which silently repairs malformed quotes and needs the column order upfront.
    """
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({CSV_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",", -1)).when(
        line.rlike(rf"\A{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN})*+\z"),
        F.transform(fields, _unquote),
    )


def _unquote(cell: Column) -> Column:
    inner = cell.substr(F.lit(2), F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def format_fixed_decimals(value: Column, decimals: int) -> Column:
    """Format a number in fixed-point notation with ``decimals`` places. Null if not finite."""
    if not 1 <= decimals <= 9:
        raise ValueError(f"decimals must be 1 to 9, not {decimals}")
    scale = 10**decimals
    scaled = F.rint(F.abs(value) * scale).cast("bigint")
    is_negative = F.when(value == 0, value.cast("string") == "-0.0").otherwise(
        value < 0
    )
    # Java's formatter is slow, so use integer arithmetic for all but very large values.
    fast_path = F.concat(
        F.when(is_negative, "-").otherwise(""),
        F.floor(scaled / scale).cast("string"),
        F.lit("."),
        _zero_pad(scaled % scale, decimals),
    )
    return F.when(F.abs(value) < 1e12 / scale, fast_path).when(
        finite_or_null(value).isNotNull(), F.format_string(f"%.{decimals}f", value)
    )


def format_list(items: Column) -> Column:
    """Format an array as ``a, b, c``, skipping null elements."""
    return F.array_join(items.cast("array<string>"), LIST_SEPARATOR)


def format_settings(
    pairs: Column, name: str = "param", value: str = "param_value"
) -> Column:
    """Format name/value structs as ``a = 1, b = None``, sorted by name and skipping null names."""

    def format_pair(pair: Column) -> Column:
        text = F.concat(
            pair[name], F.lit(" = "), F.coalesce(pair[value], F.lit("None"))
        )
        return F.struct(pair[name].alias("name"), text.alias("text"))

    return format_list(F.sort_array(F.transform(pairs, format_pair))["text"])


def format_duration(seconds: Column) -> Column:
    """Format seconds as H:MM:SS, rounding down. Hours do not wrap; negative values yield null."""
    whole_seconds = F.floor(seconds)
    text = F.concat(
        F.floor(whole_seconds / 3600).cast("string"),
        _format_minutes_seconds(whole_seconds),
    )
    return F.when(finite_or_null(seconds) >= 0, text)


def format_instant(seconds: Column) -> Column:
    """Format epoch seconds as UTC ``yyyy-MM-dd HH:mm:ss``, regardless of the session time zone."""
    whole_seconds = F.floor(seconds)
    day = F.date_from_unix_date(
        F.floor(whole_seconds / SECONDS_PER_DAY).try_cast("int")
    )
    second_of_day = F.pmod(whole_seconds, F.lit(SECONDS_PER_DAY))
    hours = _zero_pad(F.floor(second_of_day / 3600), 2)
    text = F.concat(
        day.cast("string"), F.lit(" "), hours, _format_minutes_seconds(second_of_day)
    )
    return F.when(
        (seconds >= EPOCH_SECONDS_RANGE[0]) & (seconds < EPOCH_SECONDS_RANGE[1]), text
    )


def format_stamp(seconds: Column) -> Column:
    """Format epoch seconds as UTC ``yyyyMMdd_HHmmss`` for use in file names."""
    return F.translate(format_instant(seconds), " -:", "_")


def _format_minutes_seconds(whole_seconds: Column) -> Column:
    minutes = _zero_pad(F.floor(whole_seconds % 3600 / 60), 2)
    return F.concat(F.lit(":"), minutes, F.lit(":"), _zero_pad(whole_seconds % 60, 2))


def _zero_pad(number: Column, width: int) -> Column:
    return F.lpad(number.cast("string"), width, "0")
