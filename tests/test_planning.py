"""Daily summaries, the demand forecast and the fastest routes, against plain Python on made-up trips."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from starloom.plans import demand, routes, summaries

TRIP = "pickup timestamp_ntz, color string, total double, pickup_zone string, dropoff_zone string"
START = dt.date(2019, 3, 25)


def test_summaries_answer_for_any_period(spark, scratch):
    draw = random.Random(5)
    begin = dt.datetime(2019, 2, 25)
    rows = [
        (begin + dt.timedelta(minutes=draw.randrange(28 * 1440)), draw.choice(["green", "yellow", None]), draw.choice([round(draw.gauss(20, 9), 2), 10.0]), f"z{draw.randrange(40)}", f"z{draw.randrange(40)}")
        for _ in range(30_000)
    ] + [(begin, "blue", float("nan"), "a", "b"), (begin, "blue", None, "a", "b"), (None, "blue", 5.0, "a", "b")]
    summaries.summarise_days(spark.createDataFrame(rows, TRIP).repartition(7)).write.parquet(f"{scratch}/days")
    days = spark.read.parquet(f"{scratch}/days")
    for period, first in ((F.trunc("day", "week"), lambda d: d - dt.timedelta(d.weekday())), (F.trunc("day", "year"), lambda d: d.replace(month=1, day=1))):
        groups = defaultdict(list)
        for row in rows[:-1]:
            groups[row[1], first(row[0].date())].append(row)
        found = summaries.summarise_periods(days, period.alias("since")).collect()
        assert {(r["color"], r["since"]) for r in found} == set(groups) and len(found) == len(groups)
        for r in found:
            own = groups[r["color"], r["since"]]
            totals = [t[2] for t in own if t[2] is not None and not math.isnan(t[2])]
            distinct = len({t[3:] for t in own})
            assert r["trips"] == len(own) and abs(r["routes"] - distinct) <= max(1, 0.05 * distinct)
            for name, q in (("median_total", 0.5), ("p95_total", 0.95)):
                assert (r[name] is None) == (not totals)
                if totals:
                    assert sum(t < r[name] for t in totals) <= (q + 0.01) * len(totals)
                    assert sum(t <= r[name] for t in totals) >= (q - 0.01) * len(totals)


def forecasts(spark, counts: dict[tuple[str, int], int]) -> dict[tuple[str, int], tuple[int, float]]:
    """(trips, forecast) by zone and hour from the start, for the given number of trips in hours before and after it."""
    midnight = dt.datetime.combine(START, dt.time())
    rows = [(zone, midnight + dt.timedelta(hours=hour, minutes=59), n) for (zone, hour), n in counts.items() if n]
    clean = spark.createDataFrame(rows, "pickup_zone string, pickup timestamp_ntz, n int").withColumn("copy", F.explode(F.sequence(F.lit(1), "n")))
    found = demand.forecast(clean, START).collect()
    result = {(r["pickup_zone"], int((r["hour"] - midnight).total_seconds()) // 3600): (r["trips"], r["forecast"]) for r in found}
    assert len(result) == len(found)
    return result


def error(found: dict, counts: dict, learnt: bool) -> float:
    """The summed squared error of the forecast, or of each zone's average."""
    total = 0.0
    for (zone, _), (came, expected) in found.items():
        average = sum(counts.get((zone, h), 0) for h in range(-672, 0)) / 672
        total += ((expected if learnt else average) - came) ** 2
    return total


def test_forecasts_follow_patterns_and_nothing_else(spark):
    draw = random.Random(8)
    patterns = {"day": lambda h: 6 * (8 <= h % 24 < 20), "night": lambda h: 4 * (h % 24 < 6), "flat": lambda h: 2}
    counts = {(zone, h): sum(draw.random() < 0.5 for _ in range(2 * rate(h))) for zone, rate in patterns.items() for h in range(-700, 168)}
    counts |= {("new", 5): 3, ("old", -5000): 1, ("burst", -200): 900, ("burst", 30): 1}
    found = forecasts(spark, counts)
    assert set(found) == {(zone, h) for zone in ("day", "night", "flat", "old", "burst") for h in range(168)}
    assert all(came == counts.get(key, 0) and expected >= 0 for key, (came, expected) in found.items())
    assert error(found, counts, True) < 0.5 * error(found, counts, False)
    for zone, most in (("flat", 1.05), ("burst", 1.05), ("night", 0.5)):
        own = {key: value for key, value in found.items() if key[0] == zone}
        assert error(own, counts, True) <= most * error(own, counts, False)
    later = forecasts(spark, {key: n + (key[1] >= 0) for key, n in counts.items()})
    assert all(abs(later[key][1] - found[key][1]) < 1e-9 for key in found)


def test_fastest_routes_equal_trying_every_zone(spark, scratch):
    draw = random.Random(3)
    zones = [f"z{i}" for i in range(14)]
    legs = {(a, b): float(draw.randrange(1, 60)) for a in zones for b in zones if a != b and draw.random() < 0.25}
    legs |= {(f"line{i}", f"line{i + 1}"): 1.0 for i in range(7)} | {("line0", "line7"): 30.0}
    best = dict(legs)
    places = {zone for pair in legs for zone in pair}
    for via in places:
        for a in places:
            for b in places - {a}:
                if (a, via) in best and (via, b) in best:
                    best[a, b] = min(best.get((a, b), math.inf), best[a, via] + best[via, b])
    df = spark.createDataFrame([(*pair, minutes) for pair, minutes in legs.items()], "from_zone string, to_zone string, minutes double")
    found = routes.chain_legs(df, f"{scratch}/routes").collect()
    assert {(r["from_zone"], r["to_zone"]): r["minutes"] for r in found} == best and len(found) == len(best)
    for r in found:
        assert (r["route"][0], r["route"][-1]) == (r["from_zone"], r["to_zone"])
        assert sum(legs[leg] for leg in zip(r["route"], r["route"][1:])) == r["minutes"]
        assert r["direct_min"] == legs.get((r["from_zone"], r["to_zone"]))


def test_legs_join_known_zones(spark):
    rows = [("a", "b", 4.0), ("a", "b", 8.0), ("a", "a", 1.0), ("a", "Unknown", 1.0), ("Unknown", "b", 1.0), ("b", "a", None)]
    clean = spark.createDataFrame(rows, "pickup_zone string, dropoff_zone string, duration_min double").withColumn("distance", F.lit(1.0))
    assert [tuple(r) for r in routes.direct_legs(clean).collect()] == [("a", "b", 6.0)]


def test_without_trips_there_is_nothing_to_plan(spark, scratch):
    none = spark.createDataFrame([], TRIP + ", duration_min double, distance double")
    assert summaries.summarise_periods(summaries.summarise_days(none), F.col("day")).isEmpty()
    assert demand.forecast(none, START).isEmpty()
    assert routes.chain_legs(routes.direct_legs(none), f"{scratch}/routes").isEmpty()
