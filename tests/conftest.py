"""Shared fixtures: one local Spark session, the golden trips, and the table folder."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from starloom.plans.trips import TRIP_SCHEMA


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="starloom-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("starloom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/spark-warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="starloom-case-")


def ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


# Twelve hand-made trips, each showing one cleaning or modelling edge; None is a
# missing value. The invented zones and boroughs are made up for the test.
EDGE_ROWS = [
    (0, "2019-03-01 10:00:00", "2019-03-01 10:10:00", 1, 2.0, 9.0, 1.0, 0.0, 10.0, "yellow", "cash", "Midtown", "Astoria", "Manhattan", "Bronx"),
    (1, "2019-03-01 11:00:00", "2019-03-01 11:30:00", 2, 5.0, 20.0, 0.0, 0.0, 20.0, "green", None, None, "Midtown", None, "Manhattan"),
    (2, "2019-03-01 12:00:00", "2019-03-01 12:00:00", 0, 0.0, 2.5, 0.0, 0.0, 2.5, "yellow", None, "Ghost", "Ghost", "Queens", "Queens"),
    (3, "2019-03-01 13:00:00", "2019-03-01 12:55:00", 1, 1.0, 5.0, 0.0, 0.0, 5.0, "yellow", "cash", "Midtown", "Midtown", "Manhattan", "Manhattan"),
    (4, "2019-03-01 14:00:00", "2019-03-01 14:01:00", 0, 5.0, 5.0, 0.0, 0.0, 5.0, "yellow", "cash", "Midtown", "Midtown", "Manhattan", "Manhattan"),
    (5, "2019-03-01 15:00:00", "2019-03-01 15:30:00", 1, 30.0, 80.0, 10.0, 5.76, 95.76, "yellow", "credit card", "Astoria", "UN Plaza", "Queens", "Manhattan"),
    (6, "2019-03-01 16:00:00", "2019-03-01 16:00:57", 1, 0.95, 4.0, 0.0, 0.0, 4.0, "yellow", "cash", "Midtown", "Midtown", "Manhattan", "Manhattan"),
    (7, "2019-03-01 17:00:00", "2019-03-01 17:05:00", 0, 0.0, 3.0, 0.0, 0.0, 3.0, "yellow", "cash", "Midtown", "Midtown", "Manhattan", "Manhattan"),
    (8, "2019-03-01 18:00:00", "2019-03-01 18:05:00", 0, 1.0, 6.0, 0.0, 0.0, 6.0, "yellow", "cash", "Midtown", "Midtown", "Manhattan", "Manhattan"),
    (9, "2019-03-01 19:00:00", "2019-03-01 20:00:00", 1, 1.015, 30.0, 0.0, 0.0, 30.0, "green", "cash", "Midtown", "Astoria", None, "Queens"),
    (10, "2019-03-10 01:55:00", "2019-03-10 03:05:00", 1, 7.0, 22.0, 0.0, 0.0, 22.0, "yellow", "cash", "Midtown", "Midtown", "Manhattan", "Manhattan"),
    (11, "2019-02-28 23:00:00", "2019-02-28 23:15:00", -1, -1.0, -5.0, 0.0, 0.0, -5.0, "yellow", "cash", "Midtown", "Midtown", "Manhattan", "Manhattan"),
]


def make_trips(spark, rows=EDGE_ROWS, partitions: int | None = None):
    typed = [(r[0], ts(r[1]), ts(r[2]), *r[3:]) for r in rows]
    df = spark.createDataFrame(typed, TRIP_SCHEMA)
    return df.repartition(partitions) if partitions else df


@pytest.fixture
def edge_trips(spark):
    return make_trips(spark)
