"""Shared Spark session and the miniature bank used across tests."""

from __future__ import annotations

import os
import tempfile
from datetime import date

import pytest
from pyspark.sql import SparkSession
from creditwh.sources.extracts import RAW_SCHEMAS


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="creditwh-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("creditwh-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def raw_frame(spark, name, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[name])


@pytest.fixture()
def mini_bank(spark):
    """A hand-made bank small enough to work out every result by hand.

    Account 4 names district 99, which does not exist, so pruning removes it,
    dispositions 103 (on account 4) and 104 (client 99), loan 501 and card 2.
    """
    d = date(1995, 1, 1)
    stats = (40, 20, 5, 1, 6)
    return {
        "districts": raw_frame(
            spark,
            "districts",
            [
                (1, "Alpha", "North", 50000, *stats, 46.7, 9000, "0.29", 2.5, 100, "2000", 2100),
                (2, "Beta", "South", 60000, *stats, 50.5, 8000, "?", 7.01, 100, "?", 2100),
            ],
        ),
        "accounts": raw_frame(
            spark,
            "accounts",
            [(1, 2, "MONTHLY", d), (2, 1, "MONTHLY", d), (3, 1, "WEEKLY", d), (4, 99, "MONTHLY", d)],
        ),
        "persons": raw_frame(spark, "persons", [(10, "806115", 1), (11, "520309", 2), (12, "661120", 1)]),
        "dispositions": raw_frame(
            spark,
            "dispositions",
            [
                (100, 10, 1, "OWNER"),
                (101, 11, 1, "DISPONENT"),
                (102, 12, 2, "OWNER"),
                (103, 12, 4, "OWNER"),
                (104, 99, 2, "OWNER"),
            ],
        ),
        "loans": raw_frame(
            spark,
            "loans",
            [(500, 1, "960101", 4800.0, 24, 200.0, "D"), (501, 4, "960101", 600.0, 12, 50.0, "A")],
        ),
        "payment_orders": raw_frame(
            spark,
            "payment_orders",
            [(1, 1, "AB", 111, 10.5, "SIPO"), (2, 1, "CD", 222, 20.4, " ")],
        ),
        "postings": raw_frame(
            spark,
            "postings",
            [
                (1, 1, "950105", "VYDAJ", "", 100.0, 900.0, "", "", ""),
                (2, 1, "950106", "PRIJEM", "", 200.0, 1100.0, "", "", ""),
                (3, 1, "950107", "PRIJEM", "", 300.0, 1400.0, "", "", ""),
                (4, 2, "950108", "OTHER", "", 50.0, 50.0, "", "", ""),
            ],
        ),
        "cards": raw_frame(
            spark, "cards", [(1, 100, "gold", "960101 00:00:00"), (2, 103, "classic", "960101 00:00:00")]
        ),
    }
