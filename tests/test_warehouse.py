"""Constraint checks, the full-refresh load and the streaming audit."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import EDGE_ROWS, make_trips
from starloom.operators import checks
from starloom.plans import trips, warehouse
from starloom.streaming import audit as stream_audit

SPECS = warehouse.STAR_SPECS


def _dirty_warehouse(spark):
    zone = spark.createDataFrame(
        [(1, "A", "X"), (2, "B", None), (2, "C", "X"), (3, "A", "Y")], "zone_id long, zone string, borough string"
    )
    payment = spark.createDataFrame([(1, "cash"), (2, "Cash"), (3, None)], "payment_id long, payment string")
    taxi = spark.createDataFrame([(1, "yellow"), (2, None)], "taxi_type_id long, color string")
    cols = [c for c, _ in SPECS[-1].columns]
    base = ["2019-03-01 10:00:00", "2019-03-01 10:10:00", 1, 1, 1, 1, 1, 1.0, 1.0, 0.0, 0.0, 1.0, 10.0, 6.0]
    fact_rows = [
        (1, *base),
        (1, *base),  # a rerun copy
        (2, *base[:2], 9, None, *base[4:]),  # an orphan and a null zone key
        (2, *base[:2], 1, 1, 1, 1, None, *base[7:13], float("nan")),  # the id reused, null passengers, NaN speed
    ]
    fact = spark.createDataFrame(fact_rows, ", ".join(f"{c} {t}" for c, t in SPECS[-1].columns))
    assert fact.columns == cols
    return {"dim_zone": zone, "dim_payment": payment, "dim_taxi_type": taxi, "fact_trips": fact}


def _report(df):
    return {(r["table_name"], r["check_name"], r["column_name"]): r["violations"] for r in df.collect()}


def test_validation_counts_every_violation(spark):
    report = _report(warehouse.validate(_dirty_warehouse(spark), SPECS, orphan_rows=True))
    assert report[("dim_zone", "primary_key", "zone_id")] == 1
    assert report[("dim_zone", "unique", "zone")] == 1
    assert report[("dim_zone", "not_null", "borough")] == 1
    assert report[("dim_payment", "unique", "payment")] == 0
    assert report[("dim_payment", "not_null", "payment")] == 1
    assert report[("fact_trips", "primary_key", "trip_id")] == 2
    assert report[("fact_trips", "foreign_key", "pickup_zone_id")] == 1
    assert report[("fact_trips", "foreign_key", "dropoff_zone_id")] == 0
    assert report[("fact_trips", "not_null", "dropoff_zone_id")] == 1
    assert report[("fact_trips", "not_null", "passengers")] == 1
    assert report[("fact_trips", "not_null", "speed_mph")] == 1
    assert report[("fact_trips", "orphan_rows", "pickup_zone_id,dropoff_zone_id")] == 1


def test_repeated_ids_tell_copies_from_reuse(spark):
    fact = _dirty_warehouse(spark)["fact_trips"]
    got = {r["trip_id"]: (r["copies"], r["versions"]) for r in checks.repeated_keys(fact, "trip_id").collect()}
    assert got == {1: (2, 1), 2: (2, 2)}


def test_repeated_keys_with_one_hot_key_match_brute_force(spark):
    rows = [(k % 7, k % 3) for k in range(2000)] + [(99, 1)] * 3000 + [(99, 2)]
    df = spark.createDataFrame(rows, "k long, v long").repartition(6)
    got = {r["k"]: (r["copies"], r["versions"]) for r in checks.repeated_keys(df, "k").collect()}
    want = {}
    for k in {k for k, _ in rows}:
        group = [r for r in rows if r[0] == k]
        if len(group) > 1:
            want[k] = (len(group), len(set(group)))
    assert got == want


def _star(spark):
    clean = trips.clean_trips(make_trips(spark)).rows
    return trips.build_star_schema(clean).tables()


def test_load_is_a_repeatable_full_refresh(spark, scratch):
    target = os.path.join(scratch, "warehouse")
    tables = _star(spark)
    first = {r["table_name"]: r["rows"] for r in warehouse.load_star_schema(spark, tables, target).collect()}
    second = {r["table_name"]: r["rows"] for r in warehouse.load_star_schema(spark, tables, target).collect()}
    assert first == second == {"dim_zone": 4, "dim_payment": 3, "dim_taxi_type": 2, "fact_trips": 6, "orphan_rows": 0}
    stored = warehouse.read_table(spark, target, "fact_trips")
    assert dict(stored.dtypes)["pickup_ts"] == "string"
    assert stored.where("trip_id = 4").first()["pickup_ts"] == "2019-03-01 19:00:00"


def test_load_reads_the_stored_fact_back_once(spark, scratch):
    counts = warehouse.load_star_schema(spark, _star(spark), os.path.join(scratch, "warehouse"))
    assert [r["table_name"] for r in counts.collect()] == ["dim_zone", "dim_payment", "dim_taxi_type", "fact_trips", "orphan_rows"]
    scans = [line for line in counts._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Relation [" in line]
    assert sum("pickup_zone_id" in line for line in scans) == 1


def test_rows_and_orphans_of_a_broken_or_empty_fact(spark):
    tables = _dirty_warehouse(spark)
    assert tuple(warehouse.count_orphan_rows(tables, SPECS, total="rows").first()) == (1, 4)
    assert tuple(warehouse.count_orphan_rows(tables | {"fact_trips": tables["fact_trips"].limit(0)}, SPECS, total="rows").first()) == (0, 0)
    assert warehouse.count_orphan_rows(tables, SPECS).columns == ["n"]


def test_rejected_load_keeps_the_stored_tables(spark, scratch):
    target = os.path.join(scratch, "warehouse")
    tables = _star(spark)
    warehouse.load_star_schema(spark, tables, target).collect()
    bad = dict(tables)
    bad["fact_trips"] = tables["fact_trips"].withColumn(
        "passengers", F.when(F.col("trip_id") == 1, None).otherwise(F.col("passengers"))
    )
    with pytest.raises(warehouse.ConstraintViolation, match="passengers"):
        warehouse.load_star_schema(spark, bad, target)
    stored = warehouse.read_table(spark, target, "fact_trips")
    assert stored.count() == 6 and stored.where("passengers IS NULL").count() == 0


def test_streaming_audit_equals_batch_audit(spark, scratch):
    source = os.path.join(scratch, "trips")
    for i in range(0, len(EDGE_ROWS), 4):
        make_trips(spark, EDGE_ROWS[i : i + 4]).write.mode("append").parquet(source)
    batch = sorted(tuple(r) for r in trips.cleaning_audit(make_trips(spark)).collect())
    out, chk = os.path.join(scratch, "audit"), os.path.join(scratch, "checkpoint")
    streamed = stream_audit.run_stream_audit(spark, source, out, chk)
    assert sorted(tuple(r) for r in streamed.collect()) == batch
    # A restart from the same checkpoint with no new files changes nothing.
    again = stream_audit.run_stream_audit(spark, source, out, chk)
    assert sorted(tuple(r) for r in again.collect()) == batch
