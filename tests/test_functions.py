from __future__ import annotations

import math
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from parcelcast.functions import dates, flags, numeric, text
from parcelcast.functions.literals import literal, quoted
from parcelcast.session import create_lookup_df


@pytest.fixture
def apply(spark):
    def evaluate(func, values, data_type="double"):
        df = create_lookup_df(spark, [(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(func(F.col("x"))).collect()]

    return evaluate


def test_literals_round_trip_exactly(spark):
    values = [
        0.1,
        -1e-300,
        5e-324,
        math.inf,
        -(2**63),
        True,
        None,
        "",
        "it's \\ ${x} 𠮷",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_quoted_escapes_special_characters(spark):
    assert spark.range(1).toDF("a.`b` c").selectExpr(quoted("a.`b` c")).first()[0] == 0


def test_undefined_arithmetic_returns_null(apply):
    assert (
        apply(lambda x: numeric.safe_divide(F.lit(1e300), x), [0.0, 1e-300, None])
        == [None] * 3
    )
    assert apply(numeric.shifted_log, [-1.0, -2.0, math.inf, 0.0]) == [
        None,
        None,
        None,
        0.0,
    ]
    assert apply(lambda x: numeric.shifted_log(x, 2.0), [2.0]) == [1.3862943611198906]


def test_bins_are_right_closed(apply):
    values = [0.0, 1.0, 5.0, 10.0, -3.0, 99.0, None]
    edges = [float(edge) for edge in range(1, 10)]
    assert apply(lambda _: numeric.bin_index("x", edges), values) == [
        0,
        0,
        4,
        9,
        0,
        9,
        None,
    ]
    assert apply(lambda _: numeric.bin_index("x", []), [7.0, None]) == [0, None]


def test_sample_std_of_constant_column_is_zero(spark):
    df = spark.range(0, 999, numPartitions=7).select(F.lit(0.1).alias("x"))
    assert df.agg(numeric.sample_std(F.col("x"))).first()[0] == 0.0
    assert df.limit(1).agg(numeric.sample_std(F.col("x"))).first()[0] is None


def test_parse_day_accepts_strings_and_dates(apply):
    day = date(2017, 9, 15)
    assert apply(dates.parse_day, ["2017-09-15", "2017-9-15"], "string") == [day, None]
    assert apply(dates.parse_day, [day, None], "date") == [day, None]
    assert apply(dates.month_index, [day], "date") == [21]


def test_seasonal_features_have_zero_phase_at_season_start(apply):
    features = apply(
        lambda x: F.array(*dates.seasonal_features(x).values()),
        [dates.SEASON_START],
        "date",
    )
    assert features == [[1.0, 0.0]]


def test_flags_are_never_null(apply):
    strings = ["Y", " yes ", "TRUE", "1", "\ty", "n", "", None]
    assert apply(flags.lenient_flag, strings, "string") == [True] * 4 + [False] * 4
    assert apply(flags.strict_flag, strings, "string") == [False] * 8
    for parse_flag in (flags.strict_flag, flags.lenient_flag):
        assert apply(parse_flag, [True, False, None], "boolean") == [True, False, False]
    assert apply(lambda x: flags.lenient_flag(x, True), [False, None], "boolean") == [
        False,
        True,
    ]


def reference_split_csv(line):
    cells, start = [], 0
    while True:
        if line.startswith('"', start):
            end = start + 1
            while end < len(line) and (line[end] != '"' or line.startswith('""', end)):
                end += 2 if line[end] == '"' else 1
            if line[end : end + 2] not in ('"', '",'):
                return None
            cells.append(line[start + 1 : end].replace('""', '"'))
            end += 1
        else:
            end = (line + ",").index(",", start)
            cells.append(line[start:end])
        if end == len(line):
            return cells
        start = end + 1


def test_csv_cells_matches_reference_parser(apply):
    rng = random.Random(1)
    # Randomly generated lines, most of them intentionally malformed.
    lines = [
        "".join(rng.choices('""",,a\\ \n𠮷', k=rng.randrange(9))) for _ in range(3000)
    ]
    assert apply(text.csv_cells, lines, "string") == [
        reference_split_csv(line) for line in lines
    ]


@pytest.mark.parametrize("decimals", [4, 5])
def test_fixed_decimal_formatting_matches_python(apply, decimals):
    rng = random.Random(2)
    values = [rng.gauss(0, 10 ** rng.randint(-7, 5)) for _ in range(2000)] + [
        0.0,
        -0.0,
        2.0**40,
    ]
    actual = apply(
        lambda x: text.format_fixed_decimals(x, decimals),
        [*values, math.nan, math.inf, None],
    )
    assert actual == [f"{value:.{decimals}f}" for value in values] + [None] * 3


def test_formats_durations_and_timestamps(apply):
    durations = apply(text.format_duration, [3725.9, 90_000.0, 0.0, -0.1, math.nan])
    assert durations == ["1:02:05", "25:00:00", "0:00:00", None, None]
    timestamps = apply(text.format_instant, [1_520_735_400.9, -0.5, 1e18])
    assert timestamps == ["2018-03-11 02:30:00", "1969-12-31 23:59:59", None]
    assert apply(text.format_stamp, [1_520_735_400.9]) == ["20180311_023000"]
