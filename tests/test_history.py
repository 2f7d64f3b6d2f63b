"""Zone history, the incremental trip load, busy moments and changed rules, against hand-made or brute-force results."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from conftest import EDGE_ROWS, make_trips
from pyspark.sql import functions as F
from starloom.plans import history, reports, trips, warehouse
from starloom.streaming import trip_load
from test_landing import BAD, _lines, _manifest

NAMES = [f"trips_raw_2019030{i}T000000Z.csv" for i in (1, 2, 3, 4)]


def line(pickup_hour: int, fare: float, zone: str = "Midtown", borough: str = "Manhattan") -> str:
    """A made-up CSV line of a sound trip."""
    return f"2019-03-01 {pickup_hour:02d}:00:00,2019-03-01 {pickup_hour:02d}:30:00,1,2.0,{fare},0.0,0.0,{fare},yellow,cash,{zone},Astoria,{borough},Queens"


def listing(spark, complete):
    entries = [(f"raw/{n}/part-00000.csv", "data", 1) for n in NAMES] + [(f"raw/{n}/_SUCCESS", "marker", 1) for n in complete]
    return _manifest(spark, entries)


def test_history_is_the_same_in_one_step_or_several(spark, scratch):
    bodies = [[line(1, 5.0)], [line(1, 5.0, borough="Bronx"), line(2, 5.0, "Harlem")], [line(3, 5.0)] + BAD[:1], [line(4, 5.0, borough="Queens")]]
    lines = _lines(spark, {f"raw/{n}/part-00000.csv": b for n, b in zip(NAMES, bodies)})
    at_once = history.extend_zone_history(spark, lines, listing(spark, NAMES[:3]), f"{scratch}/once")
    for complete in (NAMES[2:3], NAMES[:1] + NAMES[2:3], NAMES[:3], NAMES[:3]):  # the middle one comes last
        grown = history.extend_zone_history(spark, lines, listing(spark, complete), f"{scratch}/grown")
    day = lambda n: dt.datetime(2019, 3, n)
    want = {
        ("Midtown", "Manhattan", day(1), day(2)), ("Midtown", "Bronx", day(2), day(3)), ("Midtown", "Manhattan", day(3), None),
        ("Harlem", "Manhattan", day(2), None), ("Astoria", "Queens", day(1), None),
    }
    assert set(map(tuple, at_once.collect())) == set(map(tuple, grown.collect())) == want
    began = [(i, f"2019-{d} 10:00:00", f"2019-{d} 10:10:00", *EDGE_ROWS[0][3:]) for i, d in enumerate(("02-01", "03-01", "03-02", "03-09"))]
    counted = history.with_trips(at_once, trips.clean_trips(make_trips(spark, began)).rows)
    assert {(r["zone"], r["valid_from"].day): r["trips"] for r in counted.collect()} == {
        ("Midtown", 1): 2, ("Midtown", 2): 1, ("Midtown", 3): 1, ("Harlem", 2): 0, ("Astoria", 1): 0
    }


def test_trips_arrive_in_any_order_and_end_up_the_same(spark, scratch):
    # Trip 1 is corrected twice, trip 2 is lost again, trip 3 comes twice, and the last snapshot has no marker.
    bodies = [[line(1, 5.0), line(2, 5.0)] + BAD[:1], [line(1, 6.0), line(3, 5.0), line(3, 5.0)], [line(1, 7.0), line(4, 5.0)], [line(1, 9.0)]]
    lines = _lines(spark, {f"raw/{n}/part-00000.csv": b for n, b in zip(NAMES, bodies)}).drop("line_id").persist()
    want = [(NAMES[0], 2, 5.0), (NAMES[1], 3, 5.0), (NAMES[1], 3, 5.0), (NAMES[2], 1, 7.0), (NAMES[2], 4, 5.0)]
    whole = [lines.where(F.col("path").contains(n)) for n in NAMES]
    deliveries = {
        "in order": [(whole[0], NAMES[:1]), (whole[1], NAMES[:2]), (whole[2].union(whole[3]), NAMES[:3])],
        "backwards, cut and repeated": [
            (whole[2].union(whole[3]), NAMES[:3]), (whole[1].where("line_no > 2"), NAMES[:3]), (whole[1].where("line_no <= 2"), NAMES[:3]),
            (whole[0], NAMES[:3]), (whole[0], NAMES[:3]), (whole[2], NAMES[:3]),
        ],
    }
    for number, steps in enumerate(deliveries.values()):
        work = f"{scratch}/{number}"
        for arrived, complete in steps:
            arrived.coalesce(1).write.mode("append").parquet(f"{work}/landing")
            trip_load.receive(spark, f"{work}/landing", f"{work}/inbox", f"{work}/checkpoint")
            trip_load.take_in(spark, f"{work}/inbox", listing(spark, complete), f"{work}/store")
        got = trip_load.stored_trips(spark, f"{work}/store").select("snapshot", F.hour("pickup"), "fare").collect()
        assert sorted(map(tuple, got)) == want
        unreadable = warehouse.read_table(spark, f"{work}/store", "unreadable").select("snapshot", "line_no", "reason").collect()
        assert list(map(tuple, unreadable)) == [(NAMES[0], 4, "fields")]


def test_busiest_moments_equal_a_minute_by_minute_count(spark):
    # Made-up trips that touch, overlap, and run over midnight; the last one ends at midnight.
    spans = [("01 23:50", "02 00:20"), ("02 00:10", "02 00:20"), ("02 00:20", "02 00:40"), ("02 00:00", "02 00:05"), ("02 23:30", "03 00:00"), ("02 00:10", "02 00:20")]
    rows = [(i, f"2019-03-{a}:00", f"2019-03-{b}:00", *EDGE_ROWS[0][3:]) for i, (a, b) in enumerate(spans)]
    clean = trips.clean_trips(make_trips(spark, rows)).rows
    under_way = defaultdict(int)
    for r in clean.collect():
        moment = r["pickup"]
        while moment < r["dropoff"]:
            under_way[moment] += 1
            moment += dt.timedelta(minutes=1)
    want = set()
    for day in {m.date() for m in under_way}:
        own = {m: n for m, n in under_way.items() if m.date() == day}
        peak = max(own.values())
        want.add(("Midtown", day, peak, min(m for m, n in own.items() if n == peak), float(sum(own.values()))))
    assert {tuple(r) for r in reports.busiest_moments(clean).collect()} == want


def test_changed_rules_show_their_days(spark, edge_trips):
    every, fewer = {"R2", "R3", "R4", "R5"}, {"R2", "R3"}
    got = {(str(r[0]), r[1]): tuple(r)[2:] for r in reports.compare_rules(edge_trips, (every, 60.0), (fewer, 60.0)).collect()}
    # Rows 7 and 8 (3.0 and 6.0, in Midtown) are removed by R4 and R5 alone.
    assert got == {
        ("2019-02-28", "Manhattan"): (1, -5.0, 1, -5.0), ("2019-03-10", "Manhattan"): (1, 22.0, 1, 22.0),
        ("2019-03-01", "Manhattan"): (2, 40.0, 4, 49.0), ("2019-03-01", "Queens"): (1, 95.76, 1, 95.76),
        ("2019-03-01", "Unknown"): (1, 20.0, 1, 20.0),
    }
