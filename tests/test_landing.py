"""Landed CSV lines, snapshot choice, strict reads and the round trip through CSV."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import make_trips
from starloom.sources import files

HEADER = "pickup,dropoff,passengers,distance,fare,tip,tolls,total,color,payment,pickup_zone,dropoff_zone,pickup_borough,dropoff_borough"


def _lines(spark, files_lines):
    rows = []
    for path, body in files_lines.items():
        for no, line in enumerate([HEADER, *body], start=1):
            rows.append((len(rows), path, no, line))
    return spark.createDataFrame(rows, "line_id long, path string, line_no long, line string")


# Made-up snapshot lines for the test: quoting, missing-value tokens, 2.0
# passengers, and four broken lines (a short line, an unclosed quote, a
# fractional passenger count, a bad time).
GOOD = [
    '2019-03-01 10:00:00,2019-03-01 10:10:00,1,2.0,9.0,1.0,0.0,10.0,yellow,cash,"Midtown, ""East""",Astoria,Manhattan,Queens',
    "2019-03-01 11:00:00,2019-03-01 11:30:00.5,2.0,NaN,20.0,0.0,0.0,20.0,green,NA,N/A,,null,Manhattan",
    "2019-03-01 12:00:00,2019-03-01 12:05:00,,1.0,5.0,0.0,0.0,5.0,yellow,None, Midtown ,Midtown,Manhattan,Manhattan",
]
BAD = [
    "2019-03-01 10:00:00,2019-03-01 10:10:00,1,2.0",
    '2019-03-01 10:00:00,2019-03-01 10:10:00,1,2.0,9.0,1.0,0.0,10.0,yellow,cash,"Midtown,Astoria,Manhattan,Queens',
    "2019-03-01 10:00:00,2019-03-01 10:10:00,1.5,2.0,9.0,1.0,0.0,10.0,yellow,cash,Midtown,Astoria,Manhattan,Queens",
    "2019-03-01 25:00:00,2019-03-01 10:10:00,1,2.0,9.0,1.0,0.0,10.0,yellow,cash,Midtown,Astoria,Manhattan,Queens",
]


def _manifest(spark, entries):
    rows = [
        (i, path, path.split("/")[1], kind, dt.datetime(2019, 3, 1) + dt.timedelta(hours=h), 10)
        for i, (path, kind, h) in enumerate(entries)
    ]
    return spark.createDataFrame(rows, "file_id long, path string, snapshot string, kind string, modified_at timestamp_ntz, n_bytes long")


def test_land_and_read_back_round_trip(spark, scratch):
    trips = make_trips(spark)
    path = files.land_snapshot(trips, scratch, dt.datetime(2019, 3, 20, 6, 15, 0))
    assert path.endswith("trips_raw_20190320T061500Z.csv")
    back = files.read_csv_snapshot(spark, path).select(*trips.columns)
    assert sorted(back.collect()) == sorted(trips.collect())
    with pytest.raises(files.SnapshotExistsError):
        files.land_snapshot(trips, scratch, dt.datetime(2019, 3, 20, 6, 15, 0))


def test_landed_fields_are_parsed_once_and_strictly(spark, scratch):
    # Made-up fields: missing-value tokens, and texts that are no time or number.
    def read(**fields):
        path = files.land_snapshot(make_trips(spark).limit(1).select(*[F.lit(fields[c]).alias(c) if c in fields else F.col(c) for c in HEADER.split(",")]), tempfile.mkdtemp(dir=scratch))
        return files.read_csv_snapshot(spark, path)

    good = read(pickup="NA", passengers="2.0", distance="nan", fare="-0.0", tip="1e2")
    assert dict(good.dtypes)["passengers"] == "bigint" and dict(good.dtypes)["pickup"] == "timestamp_ntz"
    row = good.first()
    assert (row["pickup"], row["passengers"], row["distance"], str(row["fare"]), row["tip"]) == (None, 2, None, "-0.0", 100.0)
    for column, text, kind in (("dropoff", "2019-13-01 10:00:00", "timestamp"), ("passengers", "1.5", "whole number"), ("total", "2.5d", "number")):
        with pytest.raises(Exception, match=f"{column} is not a {kind}: {text}"):
            read(**{column: text}).collect()
    # A value that was parsed is not written as text and parsed again.
    assert "as string)" not in good._jdf.queryExecution().optimizedPlan().toString()
