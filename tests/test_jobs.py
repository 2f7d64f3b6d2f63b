"""Jobs over a folder of small tables, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import EDGE_ROWS, make_trips, ts
from starloom.plans import jobs, trips, warehouse
from test_landing import BAD, GOOD, _lines, _manifest

CLEAN = (0, 1, 5, 9, 10, 11)
"""The trips of ``EDGE_ROWS`` that no rule removes."""

SNAPSHOTS = [f"trips_raw_2019030{day}T061500Z.csv" for day in (5, 6, 7, 8)]


@pytest.fixture(scope="module")
def root(spark):
    """The hand-made trips, one of them with a fraction of a second, beside a made-up warehouse that an older load left."""
    folder = tempfile.mkdtemp(prefix="starloom-jobs-")
    late = F.when(F.col("row_ord") == 0, F.col("pickup") + F.expr("INTERVAL '0.999999' SECOND")).otherwise(F.col("pickup"))
    make_trips(spark).withColumn("pickup", late).write.parquet(f"{folder}/trip_records.parquet")
    measures = [1, 1.0, 5.0, 0.0, 0.0, 5.0, 10.0, 6.0]
    times = ["2019-03-01 10:00:00", "2019-03-01 10:10:00"]
    keys = [(77, 1, 2, 1), (77, 5, None, 1), (1, 6, None, None)]
    stored = {
        "wh_zone": [(1, "Astoria", "Queens"), (5, "Midtown", "Manhattan"), (9, "Harlem", "Manhattan")],
        "wh_payment": [(1, "Unknown"), (2, "cash"), (3, "credit card")],
        "wh_taxi_type": [(1, "yellow"), (2, "green")],
        "wh_trip": [(i, *times, *own, *measures) for i, own in enumerate(keys)],
    }
    for spec in warehouse.STORED_SPECS:
        schema = ", ".join(f"{c} {t}" for c, t in spec.columns)
        spark.createDataFrame(stored[spec.name], schema).write.parquet(f"{folder}/{spec.name}.parquet")
    # Made-up snapshots: one with broken lines, one whose only trip went nowhere, an empty one and an unfinished one.
    idle = GOOD[0].replace(",1,2.0,", ",1,0.0,")
    landed = {f"raw/{name}/part-00000.csv": lines for name, lines in zip(SNAPSHOTS, (GOOD + BAD, [idle], [], GOOD))}
    _lines(spark, landed).write.parquet(f"{folder}/landing_lines.parquet")
    markers = [(f"raw/{name}/_SUCCESS", "marker", 1) for name in SNAPSHOTS[:3]]
    _manifest(spark, [(path, "data", 0) for path in landed] + markers).write.parquet(f"{folder}/landing_manifest.parquet")
    return folder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_raw_trips_come_unchanged(spark, root):
    found = jobs.extract_raw(spark, root).orderBy("row_ord")
    assert found.columns == list(trips.TRIP_COLUMNS)
    assert [tuple(r) for r in found.where("row_ord > 0").collect()] == [(r[0], ts(r[1]), ts(r[2]), *r[3:]) for r in EDGE_ROWS[1:]]


def test_times_lose_their_fractions(spark, root):
    found = {r["row_ord"]: (r["pickup"], r["dropoff"]) for r in jobs.timestamps_to_text(spark, root).collect()}
    assert found == {r[0]: (r[1], r[2]) for r in EDGE_ROWS}


def test_roles_have_common_names(spark, root):
    dropoffs = jobs.project_roles(spark, root).select("zone", "borough")
    assert rows(dropoffs) == sorted(((r[12], r[14]) for r in EDGE_ROWS), key=repr)
    both = jobs.union_roles(spark, root).select("row_ord", "role", "zone", "borough")
    known = lambda value: value or "Unknown"
    expected = [(i, role, known(EDGE_ROWS[i][11 + role]), known(EDGE_ROWS[i][13 + role])) for i in CLEAN for role in (0, 1)]
    assert rows(both) == sorted(expected, key=repr)


def test_values_are_listed_once_and_in_order(spark, root):
    assert rows(jobs.distinct_values(spark, root, "payment")) == [("cash",), ("credit card",), (None,)]
    assert rows(jobs.sort_by_key(spark, root)) == [(1, "Astoria"), (2, "Ghost"), (3, "Midtown"), (4, "UN Plaza")]
    assert rows(jobs.sort_by_key(spark, root, "pickup_zone"))[-1] == (4, None)
    assert rows(jobs.count_null_cells(spark, root)) == [(5,)]


def test_shapes_of_the_star(spark, root):
    found = {r["table_name"]: (r["rows"], r["n_columns"], r["column_names"]) for r in jobs.table_shapes(spark, root).collect()}
    assert found == {
        "raw": (12, 15, list(trips.TRIP_COLUMNS)),
        "dim_zone": (4, 3, ["zone_id", "zone", "borough"]),
        "dim_payment": (3, 2, ["payment_id", "payment"]),
        "dim_taxi_type": (2, 2, ["taxi_type_id", "color"]),
        "fact_trips": (6, 15, list(trips.FACT_COLUMNS)),
    }


def test_the_stored_warehouse_is_counted_and_checked(spark, root):
    assert rows(jobs.loaded_row_counts(spark, root)) == [("wh_payment", 3), ("wh_taxi_type", 2), ("wh_trip", 3), ("wh_zone", 3)]
    assert rows(jobs.check_keys_resolved(spark, root)) == [(3,)]
    assert rows(jobs.orphan_key_values(spark, root)) == [("dropoff_zone_id", 6, 1), ("pickup_zone_id", 77, 2)]


def test_changed_keys_are_shown_with_both_values(spark, root):
    assert rows(jobs.dimension_key_drift(spark, root)) == [
        ("taxi_type", "green", 2, 1), ("taxi_type", "yellow", 1, 2),
        ("zone", "Harlem", 9, None), ("zone", "Midtown", 5, 2), ("zone", "UN Plaza", None, 3), ("zone", "Unknown", None, 4),
    ]


def test_every_complete_snapshot_has_an_audit(spark, root):
    found = {(r["snapshot"], r["step"]): r["n"] for r in jobs.audit_by_snapshot(spark, root).collect()}
    steps = ("malformed", "R1", "R2", "R3", "R4", "R5", "final")
    expected = [(4, 5, 0, 0, 0, 0, 3), (0, 0, 0, 0, 1, 0, 0), (0,) * 7]
    assert found == {(name, step): n for name, counts in zip(SNAPSHOTS, expected) for step, n in zip(steps, counts)}


def test_a_snapshot_is_validated_before_it_is_loaded(spark, root):
    found = jobs.validate_star_schema(spark, root, SNAPSHOTS[0]).where("violations > 0")
    assert rows(found.select("table_name", "check_name", "column_name", "violations")) == [
        ("fact_trips", "not_null", column, 1) for column in ("distance", "passengers", "speed_mph")
    ]


def test_landing_reports_what_it_wrote_and_never_overwrites(spark, root, scratch):
    raw, now = jobs.extract_raw(spark, root), dt.datetime(2019, 4, 1, 6, 15)
    assert rows(jobs.extract_and_land_into(spark, raw, scratch, now)) == [("trips_raw_20190401T061500Z.csv", 12, list(trips.TRIP_COLUMNS))]
    with pytest.raises(FileExistsError):
        jobs.extract_and_land_into(spark, raw, scratch, now)
