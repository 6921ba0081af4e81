from __future__ import annotations

import pytest
from parcelcast.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import TABLE_NAMES, data_folder, write_variant


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a zone with daylight saving time, since results must not depend on the time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd(small, tmp_path_factory):
    return write_edge_case_tables(small, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty(small, tmp_path_factory):
    empty_table_queries = {name: f"FROM {name} LIMIT 0" for name in TABLE_NAMES}
    return write_variant(small, tmp_path_factory.mktemp("empty"), empty_table_queries)
