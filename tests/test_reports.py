"""Reports, snapshot and fact comparison, kept keys, and the load from landed files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import EDGE_ROWS, make_trips
from starloom.functions import timestamps_to_text
from starloom.plans import reports, trips, warehouse
from starloom.sources import files
from test_landing import BAD, GOOD, _lines, _manifest


@pytest.fixture
def clean(edge_trips):
    return trips.clean_trips(edge_trips).rows


def test_trips_per_zone_and_role(clean):
    assert {tuple(r) for r in reports.trips_per_zone(clean).collect()} == {
        ("Midtown", "Manhattan", "pickup", 4), ("Unknown", "Unknown", "pickup", 1), ("Astoria", "Queens", "pickup", 1),
        ("Astoria", "Queens", "dropoff", 2), ("Midtown", "Manhattan", "dropoff", 3), ("UN Plaza", "Manhattan", "dropoff", 1),
    }


def test_daily_revenue_uses_the_zone_borough(clean):
    day = lambda month, d: dt.date(2019, month, d)
    odd = clean.withColumn("tip", F.when(F.col("row_ord") == 0, float("nan")).otherwise(F.col("tip")))
    assert {tuple(r) for r in reports.daily_revenue(odd).collect()} == {
        (day(3, 1), "Manhattan", "yellow", "cash", 1, 9.0, 0.0, 0.0, 10.0),
        (day(3, 1), "Manhattan", "green", "cash", 1, 30.0, 0.0, 0.0, 30.0),
        (day(3, 1), "Unknown", "green", "Unknown", 1, 20.0, 0.0, 0.0, 20.0),
        (day(3, 1), "Queens", "yellow", "credit card", 1, 80.0, 10.0, 5.76, 95.76),
        (day(3, 10), "Manhattan", "yellow", "cash", 1, 22.0, 0.0, 0.0, 22.0),
        (day(2, 28), "Manhattan", "yellow", "cash", 1, -5.0, 0.0, 0.0, -5.0),
    }


def test_travel_times_are_exact_medians(spark):
    rows = [("a", "b", float(v), None if v % 2 else v / 4) for v in [5, 1, 1, 9, 4, 4]] + [("b", "a", float("nan"), None), ("a", "a", 3.0, -1.0)]
    df = spark.createDataFrame(rows, "pickup_zone string, dropoff_zone string, duration_min double, distance double").repartition(3)
    assert {tuple(r) for r in reports.travel_times(df).collect()} == {("a", "b", 6, 4.0, 1.0), ("b", "a", 1, None, None), ("a", "a", 1, 3.0, -1.0)}


def test_snapshots_are_compared_with_the_next_complete_one(spark):
    names = [f"trips_raw_2019030{i}T000000Z.csv" for i in range(1, 5)]
    path = lambda i: f"raw/{names[i]}/part-00000.csv"
    lines = _lines(spark, {path(0): [GOOD[0], GOOD[0], GOOD[1]], path(1): [GOOD[2]], path(2): [*BAD, GOOD[2], GOOD[0]], path(3): [GOOD[0], GOOD[2]]})
    done = [(f"raw/{names[i]}/_SUCCESS", "marker", 1) for i in (0, 2, 3)]  # the second is incomplete
    manifest = _manifest(spark, [(path(i), "data", 1) for i in range(4)] + done)
    got = [(r["snapshot"], r["next_snapshot"], r["change"], r["copies"], r["pickup"].hour) for r in reports.compare_snapshots(lines, manifest).collect()]
    assert sorted(got) == [(names[0], names[2], "gained", 1, 12), (names[0], names[2], "lost", 1, 10), (names[0], names[2], "lost", 1, 11)]


def test_reconciliation_names_what_happened_to_each_trip(clean):
    built = timestamps_to_text(trips.fact_keys(clean).withColumnsRenamed({"pickup": "pickup_ts", "dropoff": "dropoff_ts"}))
    stored = built.where("trip_id <> 1").withColumn("fare", F.when(F.col("trip_id") == 2, 1.0).otherwise(F.col("fare")))
    stored = stored.withColumn("trip_id", F.when(F.col("trip_id") == 3, 30).otherwise(F.col("trip_id")))
    stored = stored.withColumn("color", F.when(F.col("trip_id") == 4, None).otherwise(F.col("color")))
    got = {(r["status"], r["stored_rows"], r["built_rows"], r["stored_id"], r["built_id"]) for r in reports.reconcile(stored, built).collect()}
    assert got == {
        ("added", 0, 1, None, 1), ("changed", 1, 1, 2, 2), ("renumbered", 1, 1, 30, 3), ("removed", 1, 0, 4, None),
        ("added", 0, 1, None, 4), ("same", 1, 1, 5, 5), ("same", 1, 1, 6, 6),
    }


def test_refresh_keeps_stored_keys_and_repeats(spark, clean, scratch):
    stored = {
        "dim_zone": spark.createDataFrame([(7, "Midtown", "Old"), (3, "Gone", "Old")], "zone_id long, zone string, borough string"),
        "dim_payment": spark.createDataFrame([], "payment_id long, payment string"),
        "dim_taxi_type": spark.createDataFrame([(5, "yellow"), (2, "yellow")], "taxi_type_id long, color string"),
    }
    fact = reports.refresh_with_kept_keys(spark, clean, stored, f"{scratch}/first")
    keys = sorted(tuple(r) for r in fact.select("trip_id", *trips.FACT_KEYS).collect())
    assert keys == [(1, 7, 8, 2, 2), (2, 10, 7, 1, 6), (3, 8, 9, 3, 2), (4, 7, 8, 2, 6), (5, 7, 7, 2, 2), (6, 7, 7, 2, 2)]
    zones = {tuple(r) for r in warehouse.read_table(spark, f"{scratch}/first", "dim_zone").collect()}
    assert zones == {(7, "Midtown", "Old"), (3, "Gone", "Old"), (8, "Astoria", "Queens"), (9, "UN Plaza", "Manhattan"), (10, "Unknown", "Unknown")}
    own = {name: warehouse.read_table(spark, f"{scratch}/first", name) for name in stored}
    again = reports.refresh_with_kept_keys(spark, clean, own, f"{scratch}/second")
    assert sorted(tuple(r) for r in again.select("trip_id", *trips.FACT_KEYS).collect()) == keys


@pytest.mark.parametrize("with_order", [True, False])
def test_landed_files_load_as_the_table_does(spark, clean, scratch, with_order):
    raw = make_trips(spark, EDGE_ROWS).coalesce(1)
    files.land_snapshot(raw.limit(1), f"{scratch}/raw", dt.datetime(2019, 3, 1))
    files.land_snapshot(raw if with_order else raw.drop("row_ord"), f"{scratch}/raw", dt.datetime(2019, 3, 2))
    got = reports.load_newest_snapshot(spark, f"{scratch}/raw", f"{scratch}/warehouse")
    want = timestamps_to_text(trips.build_star_schema(clean).fact_trips)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
