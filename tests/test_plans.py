"""Tests for hand-computed results on small inputs and query plan structure at scale."""

from __future__ import annotations

import re

import pytest
from parcelcast.plans import cleaning, datasets, months, scores
from parcelcast.schema import TEXT_CODES
from parcelcast.sources.tables import Tables
from tests.support import physical_plan, tuples, write_variant


def make_table_override(table, columns, rows):
    """Build a query returning only `rows` in the schema of `table`, with other columns null."""
    values_query = f"FROM (VALUES {rows}) AS given({columns})"
    return f"FROM (FROM {table} LIMIT 0) UNION ALL BY NAME {values_query}"


@pytest.fixture(scope="module")
def by_hand(small, tmp_path_factory):
    parcel_cols = "parcelid, taxamount, bedroomcnt, regionidzip"
    sale_cols = "txn_id, parcelid, logerror"
    table_data = {
        "properties_2016": (
            parcel_cols,
            "(1, 100, 2, 70), (2, NULL, 3, 70), (9, 900, 9, 70)",
        ),
        "properties_2017": (
            parcel_cols,
            "(1, 110, 4, 70), (2, 220, 5, 71), (3, 330, 6, 72)",
        ),
        "transactions_2016": (
            f"{sale_cols}, transactiondate",
            "(1, 1, 0.5, '2016-10-03'), (2, 9, 0.25, '2016-10-31'), (3, 1, NULL, '2016-11-01')",
        ),
        "transactions_2017": (
            f"{sale_cols}, transactiondate",
            "(1, 1, 0.25, '2017-09-30'), (2, 2, -0.5, '2017-02-30')",
        ),
        "scoring_template": ("parcel_id", "(1), (2), (3)"),
        "prior_scores": ("parcelid, linear_201610, linear_201711", "(1, 0.125, 1.0)"),
        "transaction_lines": (
            "file_name, line_no, line",
            "('a', 1, 'parcelid,logerror,transactiondate'), ('a', 2, '1,0.75,2017-11-02'), "
            "('a', 2, '1,0.75,2017-11-02'), ('a', 3, '1,1.75,2017-11-09')",
        ),
    }
    overrides = {
        name: make_table_override(name, *spec) for name, spec in table_data.items()
    }
    return write_variant(small, tmp_path_factory.mktemp("by_hand"), overrides)


def test_overlay_takes_only_tax_columns_from_older_snapshot(spark, by_hand):
    overlay_df = datasets.snapshot_overlay(spark, by_hand).select(
        "parcelid", "taxamount", "bedroomcnt"
    )
    assert tuples(overlay_df) == [(1, 100, 4), (2, None, 5), (3, None, 6)]


def test_training_set_joins_taxes_by_sale_year(spark, by_hand):
    columns = ("source_year", "txn_id", "month_index", "taxamount", "bedroomcnt")
    assert tuples(datasets.two_year_training_set(spark, by_hand).select(*columns)) == [
        (2016, 1, 10, 100, 4),
        (2016, 2, 10, None, None),
        (2016, 3, 11, 100, 4),
        (2017, 1, 21, 110, 4),
        (2017, 2, None, 220, 5),
    ]


def test_forecast_is_zip_baseline_plus_month_effect(spark, by_hand):
    global_mean = 0.125
    october_effect = 0.375 - 0.125
    september_effect = 0.25 - 0.125
    assert tuples(months.month_effect_forecast(spark, by_hand)) == [
        (
            parcel_id,
            baseline + october_effect,
            baseline,
            baseline,
            *[baseline + september_effect] * 3,
        )
        for parcel_id, baseline in {1: 0.375, 2: -0.5, 3: global_mean}.items()
    ]


def test_forecast_error_deduplicates_delivered_sales(spark, by_hand):
    errors_by_month = {
        row[0]: row[1:]
        for row in tuples(scores.forecast_error_by_month(spark, by_hand))
    }
    assert errors_by_month.pop("201610") == (1, 1, 0.375, -0.375)
    assert errors_by_month.pop("201711") == (2, 0, 0.5, -0.25)
    assert list(errors_by_month.values()) == [(0, 0, None, None)] * 4


def test_approximate_medians_scan_each_snapshot_once(spark, small):
    assert (
        physical_plan(cleaning.approx_column_medians(spark, small)).count("FileScan")
        == 2
    )


@pytest.mark.parametrize("query", [datasets.prepare_median_filled])
def test_numeric_models_do_not_join_text_code_columns(spark, small, monkeypatch, query):
    joined_cols = set()

    def spy_with_attributes(*args, original=Tables.with_attributes):
        joined_cols.update((df := original(*args)).columns)
        return df

    monkeypatch.setattr(Tables, "with_attributes", spy_with_attributes)
    query(spark, small)
    assert "taxamount" in joined_cols and not joined_cols & set(TEXT_CODES)
