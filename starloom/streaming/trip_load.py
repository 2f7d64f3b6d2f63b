"""Take landed snapshots into the stored trips as they arrive, each trip in its newest form.

A stream appends arriving lines to an inbox. ``take_in`` then reads every complete snapshot of which
lines are new, and merges its trips into the store: the rows of a trip in the newest snapshot that has
it replace all older ones. Merging the same snapshot again changes nothing, so lines may come in
any order, late, or twice.

Trips are stored by pickup day. Equal trips have equal days, so a merge reads and writes only the
days that new rows fall in; a list names the folder in which each day stands now. The list and all else
that a merge writes become current in one step.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.joins import maybe_broadcast
from starloom.plans import jobs, trips, warehouse
from starloom.plans.side_outputs import keep
from starloom.sources import csv_lines, folders, landing

SAME_TRIP = ("pickup", "dropoff", "pickup_zone", "dropoff_zone", "color")
NO_DAY = "none"


def receive(spark: SparkSession, source: str, inbox: str, checkpoint: str, file_glob: str | None = None) -> None:
    """Append the lines of every new file in folder ``source`` to ``inbox``, one folder for each micro-batch.

    A batch that is repeated after a stop appends its lines once more, which later steps tell by path and line number.
    """
    reader = spark.readStream.schema("path string, line_no long, line string")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{inbox}/batch-{batch_id:09d}")

    query = reader.parquet(source).writeStream.option("checkpointLocation", checkpoint).foreachBatch(append).trigger(availableNow=True).start()
    query.awaitTermination()


def _state(spark: SparkSession, store: str) -> tuple[dict[str, str], set[str], set[str]]:
    """Where each stored day stands, the snapshots that were taken in, and the batches they came in."""
    if not folders.names(spark, f"{store}/{warehouse.COMMITS}"):
        return {}, set(), set()
    rows = warehouse.read_table(spark, store, "state").collect()  # a row for each day, snapshot and batch
    found = {kind: {r["name"]: r["folder"] for r in rows if r["kind"] == kind} for kind in ("day", "snapshot", "batch")}
    return found["day"], set(found["snapshot"]), set(found["batch"])


def newest_rows(rows: DataFrame, snapshots: set[str]) -> DataFrame:
    """Of each trip, all rows from the snapshot with the greatest name that has it.

    The newest snapshot of a trip is found by a combined aggregate and joined back, so a trip
    with very many copies can be split between tasks.
    """
    ranks = F.broadcast(rows.sparkSession.createDataFrame([(s, i) for i, s in enumerate(sorted(snapshots))], "snapshot string, _rank long"))
    ranked = rows.join(ranks, "snapshot")
    newest = ranked.groupBy(*[F.col(c).alias(f"_{c}") for c in SAME_TRIP]).agg(F.max("_rank").alias("_newest"))
    same = F.col("_rank") == F.col("_newest")
    for c in SAME_TRIP:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return ranked.join(newest, same, "left_semi").drop("_rank")


def take_in(spark: SparkSession, inbox: str, manifest: DataFrame, store: str) -> None:
    """Merge every complete snapshot that is new, or of which new lines came, into ``store``.

    Unreadable lines are stored apart in ``unreadable``, with their reason. Without news nothing is written.
    """
    days, taken, merged = _state(spark, store)
    batches = folders.names(spark, inbox)
    fresh = [f"{inbox}/{b}" for b in batches if b not in merged]
    listed = landing.data_files(manifest).join(landing.complete_snapshots(manifest), "snapshot")
    news = listed.where(~F.col("snapshot").isin(*taken)) if taken else listed
    if fresh:
        news = news.unionByName(listed.join(spark.read.parquet(*fresh).select("path").distinct(), "path"))
    touched = {r["snapshot"] for r in news.select("snapshot").distinct().collect()}
    if not touched or not batches:
        return
    own = listed.where(F.col("snapshot").isin(*touched))
    own = maybe_broadcast(own, own.count())
    arrived = spark.read.parquet(*[f"{inbox}/{b}" for b in batches]).join(own.select("path"), "path", "left_semi")
    once = arrived.groupBy("path", "line_no").agg(F.first("line").alias("line"))
    parsed = csv_lines.parse_lines(once).join(own, "path").persist(StorageLevel.MEMORY_AND_DISK)
    version = warehouse.new_version(store)
    try:
        day = F.coalesce(F.to_date("pickup").cast("string"), F.lit(NO_DAY)).alias("day")
        rows = parsed.where("reason IS NULL").select("snapshot", *trips.CSV_COLUMNS)
        new_days = {r["day"] for r in rows.select(day).distinct().collect()}
        before = [days[d] for d in new_days if d in days]
        if before:
            stored = spark.read.schema(rows.schema).parquet(*before)
            rows = stored.where(~F.col("snapshot").isin(*touched)).unionByName(rows)
        newest_rows(rows, taken | touched).withColumn("day", day).hint("rebalance", "day").write.partitionBy("day").parquet(f"{version}/trips")
        unreadable = parsed.where("reason IS NOT NULL").select("snapshot", "path", "line_no", "reason")
        if taken:
            old = warehouse.read_table(spark, store, "unreadable")
            unreadable = unreadable.unionByName(old.where(~F.col("snapshot").isin(*touched)))
        unreadable.write.parquet(f"{version}/unreadable")
    finally:
        parsed.unpersist()
    state = [("day", d, f) for d, f in (days | {d: f"{version}/trips/day={d}" for d in new_days}).items()]
    state += [("snapshot", s, None) for s in taken | touched] + [("batch", b, None) for b in batches]
    spark.createDataFrame(state, "kind string, name string, folder string").coalesce(1).write.parquet(f"{version}/state")
    warehouse.commit(spark, version)


def stored_trips(spark: SparkSession, store: str) -> DataFrame:
    """(snapshot, <trip columns>): every stored trip in its newest form, with the snapshot it came from."""
    days, _, _ = _state(spark, store)
    schema = "snapshot string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in trips.TRIP_SCHEMA if f.name in trips.CSV_COLUMNS)
    return spark.read.schema(schema).parquet(*days.values()) if days else spark.createDataFrame([], schema)


def incremental_trip_load(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed lines into a new store and return its clean trips.

    Side outputs: ``audit``, counted as the rows are computed, and the ``unreadable`` lines.
    """
    work, path = jobs.shared_folder(spark, "trip-load"), f"{root.rstrip('/')}/relanded_lines.parquet"
    source, glob = (path, None) if folders.is_folder(spark, path) else (root, "relanded_lines.parquet")
    receive(spark, source, f"{work}/inbox", f"{work}/checkpoint", glob)
    take_in(spark, f"{work}/inbox", jobs.table(spark, root, "relanded_manifest"), f"{work}/store")
    rows, audit = trips.clean_and_count(stored_trips(spark, f"{work}/store"))
    keep("incremental_trip_load", audit=audit, unreadable=lambda: warehouse.read_table(spark, f"{work}/store", "unreadable"))
    return rows
