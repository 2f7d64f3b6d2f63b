"""The zone dimension over time: every version that landed snapshots show, and the trips of each.

What every snapshot says about its zones is stored, one small row for each zone and snapshot. Versions
follow from these rows alone, so snapshots can be added one by one, in any order, and give the same history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.joins import maybe_broadcast
from starloom.operators.keys import dimension_keys
from starloom.plans import jobs, trips, warehouse
from starloom.sources import csv_lines, folders, landing

OBSERVED, HISTORY = "zones_by_snapshot", "zone_history"
OBSERVED_TYPE = "snapshot string, zone string, borough string"


def zones_by_snapshot(lines: DataFrame, listed: DataFrame) -> DataFrame:
    """(snapshot, zone, borough): the zone dimension of each snapshot in ``listed`` (path, snapshot), from its readable lines.

    A zone has the borough of its first clean row by path and line, pickups before drop-offs. All snapshots
    are parsed and combined in one pass, so a large one is spread over many tasks.
    """
    files = dimension_keys(listed, "path", "_rank")
    files = maybe_broadcast(files, files.count())
    parsed = csv_lines.parse_lines(lines.join(files.select("path"), "path", "left_semi")).where("reason IS NULL").join(files, "path")
    place = F.shiftleft("_rank", csv_lines.LINE_BITS) + F.col("line_no")
    clean = trips.clean_trips(parsed.withColumn("row_ord", place)).rows
    roles = F.array(*[
        F.struct(F.lit(i).alias("role"), F.col(f"{role}_zone").alias("zone"), F.col(f"{role}_borough").alias("borough"))
        for i, role in enumerate(trips.ROLES)
    ])
    firsts = clean.select("snapshot", "row_ord", F.inline(roles)).groupBy("snapshot", "zone", "borough", "role").agg(F.min("row_ord").alias("first"))
    return firsts.groupBy("snapshot", "zone").agg(F.min_by("borough", F.struct("role", "first")).alias("borough"))


def zone_versions(observed: DataFrame) -> DataFrame:
    """(zone, borough, valid_from, valid_to): a version begins where a snapshot gives a zone another borough than before."""
    order = Window.partitionBy("zone").orderBy("snapshot")
    changed = F.row_number().over(order).eqNullSafe(1) | ~F.col("borough").eqNullSafe(F.lag("borough").over(order))
    stamp = F.to_timestamp_ntz(F.regexp_extract("snapshot", r"(\d{8}T\d{6})Z", 1), F.lit("yyyyMMdd'T'HHmmss"))
    begun = observed.withColumn("_new", changed).where("_new").select("zone", "borough", stamp.alias("valid_from"))
    return begun.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("zone").orderBy("valid_from")))


def extend_zone_history(spark: SparkSession, lines: DataFrame, manifest: DataFrame, target: str) -> DataFrame:
    """Add the complete snapshots that ``target`` does not hold yet, and return the whole history as stored.

    The old and the new rows are written together and become current at once, so a stop changes nothing.
    """
    listed = landing.data_files(manifest).join(landing.complete_snapshots(manifest), "snapshot")
    observed = spark.createDataFrame([], OBSERVED_TYPE)
    if folders.names(spark, f"{target}/{warehouse.COMMITS}"):
        observed = warehouse.read_table(spark, target, OBSERVED)
        listed = listed.join(observed.select("snapshot").distinct(), "snapshot", "left_anti")
    version = warehouse.new_version(target)
    observed.unionByName(zones_by_snapshot(lines, listed)).write.parquet(f"{version}/{OBSERVED}")
    zone_versions(spark.read.parquet(f"{version}/{OBSERVED}")).write.parquet(f"{version}/{HISTORY}")
    warehouse.commit(spark, version)
    return spark.read.parquet(f"{version}/{HISTORY}")


def with_trips(history: DataFrame, clean: DataFrame) -> DataFrame:
    """``history`` with the number of clean trips that began in each version; a zone's first one takes all earlier trips.

    Each trip finds its version in the sorted start times of its zone, one row for each zone, so no trip is
    multiplied, and trips are counted where they lie before anything is shuffled.
    """
    starts = history.groupBy("zone").agg(F.sort_array(F.collect_list("valid_from")).alias("_starts"))
    starts = maybe_broadcast(starts, starts.count())
    own = clean.select("pickup_zone", "pickup").join(starts, F.col("pickup_zone") == F.col("zone"))
    begun = F.size(F.filter("_starts", lambda s: s <= F.col("pickup")))
    counts = own.groupBy("zone", F.get("_starts", F.greatest(begun, F.lit(1)) - 1).alias("valid_from")).agg(F.count("*").alias("trips"))
    return history.join(counts, ["zone", "valid_from"], "left").select(
        "zone", "borough", "valid_from", "valid_to", F.coalesce("trips", F.lit(0)).alias("trips")
    )


def zone_history(spark: SparkSession, root: str) -> DataFrame:
    """Store the history of zones over all complete snapshots, and count the trips of every version."""
    lines, manifest = (jobs.table(spark, root, name) for name in ("landing_lines", "landing_manifest"))
    history = extend_zone_history(spark, lines, manifest, jobs.shared_folder(spark, "zone-history"))
    return with_trips(history, trips.clean_trips(jobs.raw_trips(spark, root)).rows)
