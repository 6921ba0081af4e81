from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from parcelcast.operators.columns import MissingColumnError
from parcelcast.plans import ingest, ingest_sql, runs
from parcelcast.schema import DELIVERED_SALE_TYPES, SNAPSHOT_TYPES, TEMPLATE_CSV_HEADER
from parcelcast.sources.deliveries import DeliveryStore
from parcelcast.sources.tables import Tables, read_csv
from parcelcast.storage import checkpointed, materialize
from tests.support import (
    assert_same_rows,
    read_table,
    run_sql,
    session_settings,
    tuples,
)


def test_csv_read_assigns_txn_ids_and_renames_template_columns(spark, tmp_path):
    (tmp_path / "transactions_2016.csv").write_text(
        "parcelid,logerror,transactiondate\n9,0.5,2016-01-01\n8.0,NaN,\n"
    )
    header = ",".join(TEMPLATE_CSV_HEADER)
    (tmp_path / "scoring_template.csv").write_text(f"{header}\n7,0,0,0,0,0,0\n")
    tables = Tables(spark, str(tmp_path))
    assert tuples(tables.sales(2016)) == [(0, 9, 0.5, "2016-01-01"), (1, 8, None, None)]
    assert tuples(tables.wanted_parcels()) == [(7,)]


def test_csv_txn_ids_follow_file_and_row_order_for_any_split_size(spark, tmp_path):
    csv_dir = tmp_path / "transactions_2016.csv"
    csv_dir.mkdir()
    for name, parcel_ids in {
        "a": range(7),
        "b": range(7, 300),
        "c": range(300, 340),
    }.items():
        lines = [
            "parcelid,logerror,transactiondate",
            *(f"{n},0.5,2016-01-01" for n in parcel_ids),
        ]
        (csv_dir / f"{name}.csv").write_text("\n".join(lines))
    for split_size in ("1k", "128m"):
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_size}):
            sales_df = Tables(spark, str(tmp_path)).sales(2016)
        assert tuples(sales_df.select("txn_id", "parcelid")) == [
            (n, n) for n in range(340)
        ]


def test_read_csv_infers_undeclared_column_types(spark, tmp_path):
    (tmp_path / "a.csv").write_text("code,size\n007,1.5\n")
    df = read_csv(spark, str(tmp_path / "a.csv"), {"code": "string"})
    assert tuples(df) == [("007", 1.5)]


def test_read_csv_raises_on_type_mismatch(spark, tmp_path):
    (tmp_path / "a.csv").write_text("code\n7.5\n")
    with pytest.raises(Exception, match="code holds no whole number: 7.5"):
        read_csv(spark, str(tmp_path / "a.csv"), {"code": "bigint"}).collect()


def test_read_raises_on_missing_column_or_table(spark, small, tmp_path):
    (tmp_path / "transactions_2016.csv").write_text(
        "parcelid,transactiondate\n1,2016-01-01\n"
    )
    incomplete_df = Tables(spark, small).snapshot(2016).drop("yearbuilt")
    tables = Tables(spark, str(tmp_path), {"properties_2016": incomplete_df})
    with pytest.raises(
        MissingColumnError, match="transactions_2016 lacks the columns: logerror"
    ):
        tables.sales(2016)
    with pytest.raises(MissingColumnError, match="yearbuilt"):
        tables.snapshot(2016)
    with pytest.raises(FileNotFoundError, match="properties_2017"):
        tables.snapshot(2017)


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in materialize(spark.range(3), "test").inputFiles()
    )
    with checkpointed(spark.range(3)) as df:
        assert df.count() == 3 and list(Path(checkpoint_dir).glob("*/rdd-*/part-*"))
    assert not list(Path(checkpoint_dir).glob("*/rdd-*"))


def test_file_ingestion_is_idempotent(spark, odd, tmp_path):
    lines_df = Tables(spark, odd).read("transaction_lines")
    store = DeliveryStore(spark, f"{tmp_path}/delivered_sales", DELIVERED_SALE_TYPES)
    store.load_files(lines_df.filter(F.col("line_no") < 10))
    for _ in range(2):
        ingested_df = ingest.ingest_transactions_csv(spark, odd, output=str(tmp_path))
    assert_same_rows(
        ingested_df.toArrow(), run_sql(ingest_sql.INGEST_TRANSACTIONS_CSV, odd)
    )


def test_rejected_parcel_lines_are_stored_with_reason(spark, odd, tmp_path):
    ingest.ingest_properties_csv(spark, odd, output=str(tmp_path))
    rejected_df = DeliveryStore(
        spark, f"{tmp_path}/delivered_parcels", SNAPSHOT_TYPES
    ).rejected()
    edge_cases_df = rejected_df.filter(
        F.col("file_name").isin("odd.csv", "no_header.csv")
    ).dropna()
    assert tuples(edge_cases_df.drop("line")) == [
        ("no_header.csv", 2, "bad_header"),
        *(("odd.csv", line_no, "bad_value") for line_no in (5, 6, 7)),
    ]
