"""Dimensions, surrogate keys and the trip fact on hand-made trips."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from conftest import EDGE_ROWS, make_trips
from starloom.operators.joins import DuplicateKeyError, lookup
from starloom.operators.keys import bucket_counts, dimension_keys, sequential_ids
from starloom.operators.modelling import dedupe_keep_first
from starloom.plans import trips


@pytest.fixture
def clean(edge_trips):
    return trips.clean_trips(edge_trips).rows


def test_dim_zone_shared_by_both_roles(clean):
    got = [tuple(r) for r in trips.build_dim_zone(clean).orderBy("zone_id").collect()]
    # Astoria's pickup (row 5) wins over its earlier drop-off (row 0); Ghost only
    # occurs in a removed row.
    assert got == [
        (1, "Astoria", "Queens"),
        (2, "Midtown", "Manhattan"),
        (3, "UN Plaza", "Manhattan"),
        (4, "Unknown", "Unknown"),
    ]


def test_simple_dimensions_sort_by_code_point(clean):
    pay = [tuple(r) for r in trips.build_dim_payment(clean).orderBy("payment_id").collect()]
    taxi = [tuple(r) for r in trips.build_dim_taxi_type(clean).orderBy("taxi_type_id").collect()]
    assert pay == [(1, "Unknown"), (2, "cash"), (3, "credit card")]
    assert taxi == [(1, "green"), (2, "yellow")]


def test_fact_golden_rows(clean):
    star = trips.build_star_schema(clean)
    got = {
        r["trip_id"]: (r["pickup_zone_id"], r["dropoff_zone_id"], r["payment_id"], r["taxi_type_id"], r["duration_min"], r["speed_mph"])
        for r in star.fact_trips.collect()
    }
    assert got == {
        1: (2, 1, 2, 2, 10.0, 12.0),
        2: (4, 2, 1, 1, 30.0, 10.0),
        3: (1, 3, 3, 2, 30.0, 60.0),
        4: (2, 1, 2, 1, 60.0, 1.01),
        5: (2, 2, 2, 2, 70.0, 6.0),
        6: (2, 2, 2, 2, 15.0, -4.0),
    }
    assert tuple(star.fact_trips.columns) == trips.FACT_COLUMNS


def test_null_color_gets_a_key_of_its_own(spark):
    df = make_trips(spark).withColumn("color", F.when(F.col("row_ord") == 0, None).otherwise(F.col("color")))
    clean = trips.clean_trips(df).rows
    taxi = [tuple(r) for r in trips.build_dim_taxi_type(clean).orderBy("taxi_type_id").collect()]
    assert taxi == [(1, "green"), (2, "yellow"), (3, None)]
    fact = trips.build_fact(clean, trips.build_dim_zone(clean), trips.build_dim_payment(clean), trips.build_dim_taxi_type(clean))
    assert fact.where("trip_id = 1").first()["taxi_type_id"] == 3


def test_missing_zone_stops_the_fact_build(clean):
    dim_zone = trips.build_dim_zone(clean).where("zone <> 'Midtown'")
    with pytest.raises(trips.UnresolvedKeysError, match="7 foreign key"):
        trips.build_fact(clean, dim_zone, trips.build_dim_payment(clean), trips.build_dim_taxi_type(clean))


def test_repeated_key_in_a_lookup_table_is_refused(spark, clean):
    dim = spark.createDataFrame([("cash", 1), ("cash", 2)], "payment string, payment_id long")
    with pytest.raises(DuplicateKeyError):
        lookup(clean, dim, "payment", "payment_id")


def test_lookup_never_changes_the_row_count(spark, clean):
    dim = spark.createDataFrame([("cash", 1)], "payment string, payment_id long")
    out = lookup(clean, dim, "payment", "payment_id")
    assert out.count() == clean.count()
    assert out.where("payment_id IS NULL").count() == 2


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_ids_and_boroughs_do_not_depend_on_partitioning(spark, partitions):
    clean = trips.clean_trips(make_trips(spark, partitions=partitions)).rows
    star = trips.build_star_schema(clean)
    zones = sorted(tuple(r) for r in star.dim_zone.collect())
    fact = sorted((r["trip_id"], r["pickup_zone_id"]) for r in star.fact_trips.collect())
    assert zones[0] == (1, "Astoria", "Queens")
    assert fact == [(1, 2), (2, 4), (3, 1), (4, 2), (5, 2), (6, 2)]


def test_trip_ids_follow_row_order_not_time(clean):
    rows = trips.fact_keys(clean).collect()
    by_ord = sorted((r["row_ord"], r["trip_id"]) for r in rows)
    assert [t for _, t in by_ord] == list(range(1, len(rows) + 1))


def test_sequential_ids_match_brute_force_on_gappy_keys(spark):
    rnd = random.Random(5)
    keys = rnd.sample(range(-(10**12), 10**12), 3000) + [None]
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k long, v long").repartition(7)
    got = {r["v"]: r["id"] for r in sequential_ids(df, "k", "id", width=100).collect()}
    order = sorted(range(len(keys)), key=lambda i: (keys[i] is None, keys[i] or 0))
    assert got == {v: i + 1 for i, v in enumerate(order)}


def test_rows_of_two_large_files_stay_in_buckets_of_bounded_size(spark):
    # A file's rank in the high bits leaves a wide gap between the keys of two files.
    df = spark.range(0, 5000, numPartitions=5).select(F.shiftleft(F.col("id") % 2 + 1, 40).bitwiseOR(F.col("id") * 3).alias("k"))
    counts = [r["rows"] for r in bucket_counts(df, "k", width=256).collect()]
    assert sum(counts) == 5000 and max(counts) <= 256
    got = sorted(tuple(r) for r in sequential_ids(df, "k", "id", width=256).select("k", "id").collect())
    assert [i for _, i in got] == list(range(1, 5001))


def test_a_build_reads_the_trips_twice_and_never_for_counting_alone(spark, edge_trips, scratch):
    edge_trips.write.parquet(f"{scratch}/trips")
    clean = trips.clean_trips(trips.read_trips(spark, f"{scratch}/trips")).rows
    fact = trips.build_star_schema(clean).fact_trips  # the profile has been read by now
    assert fact._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1


def test_dimension_keys_in_parallel_buckets_match_one_task(spark):
    rnd = random.Random(9)
    words = {"".join(rnd.choice("aZé中 ,\"") for _ in range(rnd.randint(0, 8))) for _ in range(2500)}
    values = sorted(words, key=lambda s: s.encode("utf-8"))
    df = spark.createDataFrame([(w,) for w in words] + [(None,)], "zone string").repartition(5)
    got = {r["zone"]: r["zone_id"] for r in dimension_keys(df, "zone", "zone_id", local_rows=100).collect()}
    expected = {w: i + 1 for i, w in enumerate(values)}
    expected[None] = len(values) + 1
    assert got == expected


def test_zone_borough_conflicts_and_dropoff_only(clean):
    conflicts = {r["zone"]: (r["n_boroughs"], r["borough_kept"]) for r in trips.zone_borough_conflicts(clean).collect()}
    assert conflicts["Astoria"] == (2, "Queens")
    assert conflicts["Midtown"] == (2, "Manhattan")
    only = {r["zone"]: r["n_trips"] for r in trips.dropoff_only_zones(clean).collect()}
    assert only == {"UN Plaza": 1}


def test_empty_clean_input_gives_empty_tables(spark):
    clean = trips.clean_trips(make_trips(spark, EDGE_ROWS[2:5])).rows
    star = trips.build_star_schema(clean)
    assert [t.count() for t in star.tables().values()] == [0, 0, 0, 0]


def test_dedupe_keep_first_matches_brute_force(spark):
    rnd = random.Random(11)
    keys = ["a", "b", "c", None]
    boroughs = ["x", "y", None]
    rows = [(rnd.choice(keys), rnd.choice(boroughs), rnd.randint(0, 1), i) for i in rnd.sample(range(10**9), 4000)]
    # One key holds most rows, as a busy zone does.
    rows += [("a", rnd.choice(boroughs), 1, i) for i in range(10**9, 10**9 + 3000)]
    df = spark.createDataFrame(rows, "zone string, borough string, role long, row_ord long").repartition(9)
    got = {r["zone"]: r["borough"] for r in dedupe_keep_first(df, "zone", ["borough"], ["role", "row_ord"]).collect()}
    first = {}
    for zone, borough, role, ord_ in sorted(rows, key=lambda r: (r[2], r[3])):
        first.setdefault(zone, borough)
    assert got == first


def test_dimensions_from_one_profile_equal_separate_builds(edge_trips):
    clean = trips.clean_trips(edge_trips).rows
    dims = trips.build_dimensions(clean)
    for together, alone in [
        (dims.dim_zone, trips.build_dim_zone(clean)),
        (dims.dim_payment, trips.build_dim_payment(clean)),
        (dims.dim_taxi_type, trips.build_dim_taxi_type(clean)),
    ]:
        assert together.columns == alone.columns
        assert sorted(together.collect()) == sorted(alone.collect())


def test_fact_checks_count_null_payment_without_a_parent(spark, clean):
    dims = trips.build_dimensions(clean)
    no_unknown = dims.dim_payment.where("payment <> 'Unknown'")
    n, buckets = trips.fact_checks(dims.profile, dims.dim_zone, no_unknown, dims.dim_taxi_type)
    assert n == clean.where("payment = 'Unknown'").count()
    assert buckets == 1
