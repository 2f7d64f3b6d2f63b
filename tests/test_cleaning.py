"""Cleaning rules, measures and the audit on hand-made trips."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from conftest import EDGE_ROWS, make_trips
from starloom.functions import round_half_even
from starloom.plans import trips


def audit_dict(df):
    return {r["step"]: (r["unit"], r["n"]) for r in df.collect()}


def test_audit_counts_each_row_under_its_first_broken_rule(edge_trips):
    audit = audit_dict(trips.cleaning_audit(edge_trips))
    assert audit["R1"] == ("cells", 5)
    assert audit["R2"][1] == 2
    assert audit["R3"][1] == 2
    assert audit["R4"][1] == 1
    assert audit["R5"][1] == 1
    assert audit["final"][1] == 6
    removed = sum(audit[s][1] for s in ("R2", "R3", "R4", "R5"))
    assert removed + audit["final"][1] == len(EDGE_ROWS)


def test_audit_has_six_steps_in_order(edge_trips):
    rows = trips.cleaning_audit(edge_trips).collect()
    assert [r["step"] for r in rows] == ["R1", "R2", "R3", "R4", "R5", "final"]


def test_rejected_rows_carry_the_first_rule(edge_trips):
    got = {r["row_ord"]: r["step"] for r in trips.rejected_trips(edge_trips).collect()}
    # Row 2 breaks R2, R4 and R5; row 4 breaks R3 and R5; row 7 breaks R4 and R5.
    assert got == {2: "R2", 3: "R2", 4: "R3", 6: "R3", 7: "R4", 8: "R5"}


def test_clean_rows_and_measures(edge_trips):
    clean = trips.clean_trips(edge_trips).rows
    rows = {r["row_ord"]: r for r in clean.collect()}
    assert sorted(rows) == [0, 1, 5, 9, 10, 11]
    assert rows[1]["payment"] == "Unknown" and rows[1]["pickup_zone"] == "Unknown"
    # 30 miles in 30 minutes is exactly 60 mph and stays.
    assert rows[5]["speed_mph"] == 60.0
    # Wall-clock time across the spring-forward night: 70 minutes, not 10.
    assert rows[10]["duration_min"] == 70.0
    # Negative money, distance and passengers pass every rule.
    assert rows[11]["speed_mph"] == -4.0
    # The colour is never imputed.
    assert set(clean.columns) >= {"duration_min", "speed_mph"}


def test_speed_just_over_sixty_is_removed(spark):
    # 0.95 miles in 57 seconds is 60 mph on paper and 60.00000000000001 in doubles.
    df = make_trips(spark, [EDGE_ROWS[6]])
    speed = trips.with_measures(df).first()["speed_mph"]
    assert speed > 60.0
    assert trips.clean_trips(df).rows.count() == 0


def test_missing_measures_never_remove_a_row(spark):
    base = list(EDGE_ROWS[0])
    no_distance = tuple(base[:4] + [None] + base[5:])
    nan_distance = tuple([1] + base[1:4] + [float("nan")] + base[5:])
    no_passengers = tuple([2] + base[1:3] + [None] + base[4:])
    df = make_trips(spark, [no_distance, nan_distance, no_passengers])
    audit = audit_dict(trips.cleaning_audit(df))
    assert audit["final"][1] == 3
    assert all(audit[s][1] == 0 for s in ("R2", "R3", "R4", "R5"))


def test_missing_dropoff_keeps_the_row(spark):
    df = make_trips(spark, [EDGE_ROWS[0]]).withColumn("dropoff", F.lit(None).cast("timestamp_ntz"))
    clean = trips.clean_trips(df).rows.collect()
    assert len(clean) == 1
    assert clean[0]["duration_min"] is None and clean[0]["speed_mph"] is None


def test_only_broken_rows_give_zero_counts_not_nulls(spark):
    df = make_trips(spark, EDGE_ROWS[2:5])
    audit = audit_dict(trips.cleaning_audit(df))
    assert audit["final"][1] == 0
    assert all(isinstance(n, int) for _, n in audit.values())
    assert trips.clean_trips(df).rows.count() == 0


def test_round_half_even_on_the_double(spark):
    df = spark.createDataFrame([(1.015,), (0.125,), (2.675,), (-4.0,), (None,), (float("nan"),)], "x double")
    got = [r[0] for r in df.select(round_half_even("x")).collect()]
    # Scale by 100 in doubles, round half to even, scale back: 1.015 * 100 is
    # 101.49999999999999 and goes down, 2.675 * 100 is exactly 267.5 and goes up.
    assert got[:4] == [1.01, 0.12, 2.68, -4.0]
    assert got[4] is None and math.isnan(got[5])


def test_null_cells_by_column(edge_trips):
    from starloom.operators import cleaning

    got = {r["column_name"]: r["nulls"] for r in cleaning.null_cells_by_column(edge_trips, trips.IMPUTED_COLUMNS).collect()}
    assert sum(got.values()) == 5
    assert got["payment"] == 2 and got["pickup_borough"] == 2
