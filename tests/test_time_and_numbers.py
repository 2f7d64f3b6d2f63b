"""Durations in any session time zone, and exact values from CSV text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import make_trips, ts
from starloom.functions.measures import duration_minutes
from starloom.sources.files import land_snapshot, read_csv_snapshot

HEADER = "pickup,dropoff,passengers,distance,fare,tip,tolls,total,color,payment,pickup_zone,dropoff_zone,pickup_borough,dropoff_borough,row_ord"
REST = "1,1.5,9.0,0,0,9,yellow,cash,A,B,C,D"


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_clock_changes_do_not_touch_durations(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.sql(
            "SELECT TIMESTAMP_NTZ'2019-03-10 02:30:00' a, TIMESTAMP_NTZ'2019-03-10 03:10:00' b"
            " UNION ALL SELECT TIMESTAMP_NTZ'2019-03-10 01:55:00', TIMESTAMP_NTZ'2019-03-10 03:05:00'"
        )
        got = sorted(r[0] for r in rows.select(duration_minutes("a", "b")).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [40.0, 70.0]


@pytest.mark.parametrize("name", ["two\nlines", "a\rreturn", 'quote " and, comma'])
def test_landed_text_and_order_survive(spark, scratch, name):
    trips = make_trips(spark).limit(2).withColumns({"row_ord": F.col("row_ord") + 2**53 + 1, "pickup_zone": F.lit(name)})
    back = read_csv_snapshot(spark, land_snapshot(trips, scratch, ts("2019-04-01 00:00:00")))
    assert sorted(map(tuple, back.select(trips.columns).collect()), key=str) == sorted(map(tuple, trips.collect()), key=str)
