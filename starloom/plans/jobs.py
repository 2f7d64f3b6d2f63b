"""Runnable jobs over a folder of tables, one function per report or pipeline step.

Each job takes a Spark session and the folder holding the input tables
(``<root>/<table>.parquet``) and returns a DataFrame; jobs that store something
write under the session's shared checkpoint folder and return what they read
back. Tables used:

- ``trip_records``: raw trips in extract order (``row_ord`` is the order);
- ``landing_manifest`` and ``landing_lines``: the landing folder's file listing
  and the text lines of its CSV files;
- ``wh_zone``, ``wh_payment``, ``wh_taxi_type``, ``wh_trip``: a warehouse stored
  by an earlier load.

What a job yields beside its result is kept for :func:`starloom.plans.side_outputs.side_outputs`.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import round_half_even, timestamps_to_text as format_timestamps
from starloom.operators import checks, cleaning, modelling
from starloom.operators.joins import maybe_broadcast
from starloom.operators import keys
from starloom.plans import trips, warehouse
from starloom.plans.side_outputs import keep
from starloom.plans.trips import IMPUTED_COLUMNS, StarSchema
from starloom.plans.warehouse import STAR_SPECS, STORED_SPECS
from starloom.sources import csv_lines, files, folders, landing
from starloom.streaming import audit as stream_audit

STORED = ("wh_zone", "wh_payment", "wh_taxi_type", "wh_trip")
# Snapshot whose lines the single-snapshot reports read unless told otherwise.
DEFAULT_SCAN_SNAPSHOT = "trips_raw_20190319T061500Z.csv"
DEFAULT_VALIDATE_SNAPSHOT = "trips_raw_20190305T061500Z.csv"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def raw_trips(spark: SparkSession, root: str) -> DataFrame:
    return trips.read_trips(spark, f"{root.rstrip('/')}/trip_records.parquet")


def stored_warehouse(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: table(spark, root, name) for name in STORED}


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for ``purpose`` under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``. Only a local session without
    one gets a new temporary folder, registered as its checkpoint folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="starloom-")
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/starloom/{purpose}-{uuid.uuid4().hex}"


# --- cleaning -------------------------------------------------------------------


def extract_raw(spark: SparkSession, root: str) -> DataFrame:
    """Raw trips, all fifteen columns unchanged, read with the declared schema."""
    return raw_trips(spark, root)


def count_null_cells(spark: SparkSession, root: str) -> DataFrame:
    """Missing categorical cells that rule R1 imputes, over all raw rows."""
    return cleaning.count_null_cells(raw_trips(spark, root), IMPUTED_COLUMNS)


def null_cells_by_column(spark: SparkSession, root: str) -> DataFrame:
    """The R1 missing-cell count per imputed column."""
    return cleaning.null_cells_by_column(raw_trips(spark, root), IMPUTED_COLUMNS)


def cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    """Cells imputed, rows removed by each rule in turn, and rows left."""
    return trips.cleaning_audit(raw_trips(spark, root))


def clean_trips(spark: SparkSession, root: str) -> DataFrame:
    """Clean trips with unrounded duration and speed. Side output: ``audit``, counted as the rows are computed."""
    rows, audit = trips.clean_and_count(raw_trips(spark, root))
    keep("clean_trips", audit=audit)
    return rows


def quarantine_rejected_trips(spark: SparkSession, root: str) -> DataFrame:
    """Every removed trip with the first rule it broke."""
    return trips.rejected_trips(raw_trips(spark, root))


def impute_categoricals(spark: SparkSession, root: str) -> DataFrame:
    """Rule R1 applied to every raw row."""
    return trips.impute_categoricals(raw_trips(spark, root)).select("row_ord", *IMPUTED_COLUMNS)


def duration_minutes(spark: SparkSession, root: str) -> DataFrame:
    return trips.with_measures(raw_trips(spark, root)).select("row_ord", "duration_min")


def speed_mph(spark: SparkSession, root: str) -> DataFrame:
    return trips.with_measures(raw_trips(spark, root)).select("row_ord", "speed_mph")


def _kept_by(spark: SparkSession, root: str, step: str, shown: str) -> DataFrame:
    rule = next(r for r in trips.removal_rules() if r.step == step)
    return trips.with_measures(raw_trips(spark, root)).filter(rule.keep_predicate()).select("row_ord", shown)


def drop_nonpositive_duration(spark: SparkSession, root: str) -> DataFrame:
    """Rule R2 alone: rows whose duration is positive or missing."""
    return _kept_by(spark, root, "R2", "duration_min")


def drop_overspeed(spark: SparkSession, root: str) -> DataFrame:
    """Rule R3 alone: rows at most 60 mph, unrounded, or with no speed."""
    return _kept_by(spark, root, "R3", "speed_mph")


def drop_zero_distance(spark: SparkSession, root: str) -> DataFrame:
    """Rule R4 alone: rows whose distance is not exactly zero."""
    return _kept_by(spark, root, "R4", "distance")


def drop_zero_passengers(spark: SparkSession, root: str) -> DataFrame:
    """Rule R5 alone: rows whose passenger count is not exactly zero."""
    return _kept_by(spark, root, "R5", "passengers")


def round_measures(spark: SparkSession, root: str) -> DataFrame:
    """Duration and speed rounded as the fact stores them."""
    m = trips.with_measures(raw_trips(spark, root))
    return m.select(
        "row_ord",
        round_half_even("duration_min").alias("duration_min"),
        round_half_even("speed_mph").alias("speed_mph"),
    )


def timestamps_to_text(spark: SparkSession, root: str) -> DataFrame:
    """Pickup and drop-off as storage text, fractions cut off."""
    return format_timestamps(raw_trips(spark, root).select("row_ord", "pickup", "dropoff"))


# --- dimensions -----------------------------------------------------------------


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return trips.clean_trips(raw_trips(spark, root)).rows


def project_roles(spark: SparkSession, root: str, role: str = "dropoff") -> DataFrame:
    """One role's zone and borough under the common names zone and borough."""
    return modelling.project_role(raw_trips(spark, root), trips.ROLES[role])


def union_roles(spark: SparkSession, root: str) -> DataFrame:
    """Pickup and drop-off roles of clean trips stacked, two rows per trip."""
    return trips.zone_roles(_clean(spark, root))


def distinct_values(spark: SparkSession, root: str, column: str = "color") -> DataFrame:
    """Distinct values of one raw column, NULL counting as a value."""
    return modelling.distinct_values(raw_trips(spark, root), column)


def dedupe_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """Each zone with the borough of its first role row."""
    return trips.zone_first_borough(_clean(spark, root))


def dimension_keys(spark: SparkSession, root: str, column: str = "payment", id_name: str = "payment_id") -> DataFrame:
    """Surrogate keys 1..N in code-point order, NULL last, for one raw column."""
    values = raw_trips(spark, root).select(column).distinct()
    return keys.dimension_keys(values, column, id_name).select(id_name, column)


def sort_by_key(spark: SparkSession, root: str, column: str = "dropoff_zone", alias: str = "zone") -> DataFrame:
    """Distinct values of one column with their 1-based position in key order."""
    values = raw_trips(spark, root).select(F.col(column).alias(alias))
    return keys.sort_positions(values, alias)


def build_dim_zone(spark: SparkSession, root: str) -> DataFrame:
    return trips.build_dim_zone(_clean(spark, root))


def build_simple_dim(spark: SparkSession, root: str, column: str = "color", id_name: str = "taxi_type_id") -> DataFrame:
    """A one-column dimension of clean trips, keys in value order."""
    return modelling.build_simple_dim(_clean(spark, root), column, id_name).select(id_name, column)


def zone_borough_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return trips.zone_borough_conflicts(_clean(spark, root))


def dropoff_only_zones(spark: SparkSession, root: str) -> DataFrame:
    return trips.dropoff_only_zones(_clean(spark, root))


def _drift(dim: str, stored: DataFrame, built: DataFrame, key: str, id_name: str) -> DataFrame:
    old = stored.select(F.col(key).alias("_old_value"), F.col(id_name).alias("old_id"))
    new = built.select(F.col(key).alias("_new_value"), F.col(id_name).alias("new_id"))
    joined = old.join(new, old["_old_value"].eqNullSafe(new["_new_value"]), "full_outer")
    return joined.where(~F.col("old_id").eqNullSafe(F.col("new_id"))).select(
        F.lit(dim).alias("dim"),
        F.coalesce("_old_value", "_new_value").alias("value"),
        "old_id",
        "new_id",
    )


def dimension_key_drift(spark: SparkSession, root: str) -> DataFrame:
    """Natural keys whose stored surrogate key differs from a fresh build."""
    dim_zone, dim_payment, dim_taxi_type = _dims(_clean(spark, root))
    wh = stored_warehouse(spark, root)
    parts = [
        _drift("zone", wh["wh_zone"], dim_zone, "zone", "zone_id"),
        _drift("payment", wh["wh_payment"], dim_payment, "payment", "payment_id"),
        _drift("taxi_type", wh["wh_taxi_type"], dim_taxi_type, "color", "taxi_type_id"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# --- fact -----------------------------------------------------------------------


def fact_keys(spark: SparkSession, root: str) -> DataFrame:
    return trips.fact_keys(_clean(spark, root)).select("row_ord", "trip_id")


def lookup_key(spark: SparkSession, root: str) -> DataFrame:
    clean = _clean(spark, root)
    return trips.lookup_payment(clean, trips.build_dim_payment(clean)).select("row_ord", "payment_id")


def lookup_role_keys(spark: SparkSession, root: str) -> DataFrame:
    clean = _clean(spark, root)
    return trips.lookup_role_keys(clean, trips.build_dim_zone(clean)).select(
        "row_ord", "pickup_zone_id", "dropoff_zone_id"
    )


def _dims(clean: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    dims = trips.build_dimensions(clean)
    return dims.dim_zone, dims.dim_payment, dims.dim_taxi_type


def project_fact(spark: SparkSession, root: str) -> DataFrame:
    clean = _clean(spark, root)
    return trips.assemble_fact(clean, *_dims(clean))


def build_fact(spark: SparkSession, root: str) -> DataFrame:
    clean = _clean(spark, root)
    dims = trips.build_dimensions(clean)
    return trips.build_fact(clean, dims.dim_zone, dims.dim_payment, dims.dim_taxi_type, profile=dims.profile)


def check_keys_resolved(spark: SparkSession, root: str) -> DataFrame:
    """NULL foreign-key cells in the stored fact."""
    return trips.unresolved_keys(table(spark, root, "wh_trip"))


def _shapes(tables: dict[str, DataFrame]) -> DataFrame:
    return checks.table_shapes(tables)


def star_of(clean: DataFrame) -> StarSchema:
    return trips.build_star_schema(clean)


def build_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of the four star tables built from one clean input. Side outputs: the four tables."""
    star = star_of(_clean(spark, root))
    keep("build_star_schema", **star.tables())
    return _shapes(star.tables()).select("table_name", "rows", "n_columns")


def table_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Shapes and column names of the raw table and the four star tables."""
    raw = raw_trips(spark, root)
    return _shapes({"raw": raw, **star_of(trips.clean_trips(raw).rows).tables()})


def preview(clean: DataFrame, n: int = 3) -> tuple[DataFrame, DataFrame]:
    """The first ``n`` fact rows by trip id and the first ``n`` zone rows.

    Trip ids follow row order, so the first rows are the ``n`` clean rows with
    the smallest ``row_ord`` - a top-k, not a sort of the whole fact.
    """
    dim_zone, dim_payment, dim_taxi_type = _dims(clean)
    first = clean.orderBy("row_ord").limit(n)
    numbered = first.withColumn("trip_id", F.row_number().over(Window.orderBy("row_ord")).cast("long"))
    keyed = trips.lookup_taxi_type(
        trips.lookup_payment(trips.lookup_role_keys(numbered, dim_zone), dim_payment), dim_taxi_type
    )
    return trips.project_fact(keyed), dim_zone.where(F.col("zone_id") <= n)


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows with trip ids 1 to 3. Side output: ``dim_zone``, the zone rows 1 to 3."""
    fact, zones = preview(_clean(spark, root))
    keep("preview_rows", dim_zone=zones)
    return fact


# --- stored warehouse checks ------------------------------------------------------


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.check_not_null(stored_warehouse(spark, root), STORED_SPECS)


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.check_primary_key(stored_warehouse(spark, root), STORED_SPECS)


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.check_unique(stored_warehouse(spark, root), STORED_SPECS)


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.check_foreign_keys(stored_warehouse(spark, root), STORED_SPECS)


def count_orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.count_orphan_rows(stored_warehouse(spark, root), STORED_SPECS)


def validate_stored_warehouse(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.validate(stored_warehouse(spark, root), STORED_SPECS, orphan_rows=True)


def repeated_fact_ids(spark: SparkSession, root: str) -> DataFrame:
    """Stored trip ids found more than once: copies and distinct versions."""
    fact = table(spark, root, "wh_trip")
    return checks.repeated_keys(fact, "trip_id").select("trip_id", "copies", "versions")


def orphan_key_values(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.orphan_key_values(stored_warehouse(spark, root), STORED_SPECS)


def loaded_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return checks.row_counts(stored_warehouse(spark, root))


# --- landing ----------------------------------------------------------------------


def _landing(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, root, "landing_lines"), table(spark, root, "landing_manifest")


def snapshot_inventory(spark: SparkSession, root: str) -> DataFrame:
    lines, manifest = _landing(spark, root)
    return landing.snapshot_inventory(manifest, lines)


def quarantine_malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every data line of every landed file that cannot be read, with the reason."""
    lines, _ = _landing(spark, root)
    return csv_lines.malformed_lines(lines.select("path", "line_no", "line"))


def scan_csv_typed(spark: SparkSession, root: str, snapshot: str = DEFAULT_SCAN_SNAPSHOT) -> DataFrame:
    """Typed trips of one snapshot's lines; fails on a malformed line."""
    lines, manifest = _landing(spark, root)
    return landing.read_snapshot(lines, manifest, snapshot).drop("snapshot")


def read_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    lines, manifest = _landing(spark, root)
    return landing.read_latest_snapshot(lines, manifest)


def audit_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The cleaning audit of each complete snapshot, unreadable lines counted apart.

    All snapshots are audited in one job: lines are parsed once, labelled by the
    first rule they break, and counted per snapshot as a partial aggregate, so
    a large snapshot never lands in one task.
    """
    lines, manifest = _landing(spark, root)
    complete = landing.complete_snapshots(manifest)
    files_ = landing.data_files(manifest).join(complete, "snapshot")
    side = maybe_broadcast(files_, files_.count())
    picked = lines.join(side, "path").select("path", "line_no", "line")
    parsed = csv_lines.parse_lines(picked).join(side, "path")
    rules = trips.removal_rules()
    labelled = cleaning.label_rows(trips.with_measures(parsed), rules)
    good = F.col("reason").isNull()
    step = F.col(cleaning.STEP_COLUMN)
    cells = F.lit(0)
    for c in IMPUTED_COLUMNS:
        cells = cells + F.col(c).isNull().cast("int")
    per_snapshot = labelled.groupBy("snapshot").agg(
        F.count_if(~good).alias("malformed"),
        F.sum(F.when(good, cells)).alias("R1"),
        *[F.count_if(good & (step == r.step)).alias(r.step) for r in rules],
        F.count_if(good & step.isNull()).alias("final"),
    )
    steps = [("malformed", "lines"), ("R1", "cells")] + [(r.step, "rows") for r in rules] + [("final", "rows")]
    return complete.join(per_snapshot, "snapshot", "left").select(
        "snapshot",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(s).alias("step"),
                        F.lit(u).alias("unit"),
                        F.coalesce(F.col(s).cast("long"), F.lit(0).cast("long")).alias("n"),
                    )
                    for s, u in steps
                ]
            )
        ),
    )


@dataclass
class SnapshotClean:
    """The current snapshot's typed rows, their clean rows and the cleaning audit."""

    snapshot: str
    raw: DataFrame
    rows: DataFrame
    audit: DataFrame
    parsed: DataFrame

    def release(self) -> None:
        """Drop the cached parsed lines."""
        self.parsed.unpersist()


def clean_snapshot(lines: DataFrame, manifest: DataFrame) -> SnapshotClean:
    """Resolve the current snapshot once, read it strictly and clean it.

    The parsed lines are persisted (memory, spilling to disk)
    before the malformed-line check, so the check fills the cache and every
    later step reads parsed rows instead of parsing the CSV text again; call
    :meth:`SnapshotClean.release` when done.
    """
    snapshot = landing.current_snapshot(manifest)
    parsed = landing.readable_rows(lines, manifest, snapshot).persist(StorageLevel.MEMORY_AND_DISK)
    csv_lines.assert_readable(parsed, snapshot)
    raw = parsed.drop("reason")
    cleaned = trips.clean_trips(raw)
    return SnapshotClean(snapshot, raw, cleaned.rows, cleaned.audit, parsed)


def clean_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Clean trips of the newest complete snapshot. Side output: ``audit``, counted as the rows are computed."""
    rows, audit = trips.clean_and_count(landing.read_latest_snapshot(*_landing(spark, root)))
    keep("clean_latest_snapshot", audit=audit)
    return rows


@dataclass
class TransformReport:
    """What one transform run read and built; nothing of it is stored."""

    snapshot: str
    audit: DataFrame
    shapes: DataFrame
    fact_preview: DataFrame
    zone_preview: DataFrame


def _held(spark: SparkSession, df: DataFrame) -> DataFrame:
    """A small report computed now, so that caches behind it can be released."""
    return spark.createDataFrame(df.collect(), df.schema)


def transform(lines: DataFrame, manifest: DataFrame) -> TransformReport:
    """Newest complete snapshot -> clean rows -> star schema, reported, not stored.

    The snapshot is parsed once into a cache; the reports (a few rows each) are
    computed before the cache is released.
    """
    spark = lines.sparkSession
    snap = clean_snapshot(lines, manifest)
    try:
        raw = snap.raw.select(*trips.CSV_COLUMNS)
        star = star_of(snap.rows)
        shapes = _shapes({"raw": raw, **star.tables()}).select("table_name", "rows", "n_columns")
        fact_preview, zone_preview = preview(snap.rows)
        return TransformReport(
            snap.snapshot,
            _held(spark, snap.audit),
            _held(spark, shapes),
            _held(spark, fact_preview),
            _held(spark, zone_preview),
        )
    finally:
        snap.release()


def transform_preview(spark: SparkSession, root: str) -> DataFrame:
    """Shapes of what a transform of the newest snapshot would store.

    Side outputs: ``snapshot``, the name of what was read, its ``audit``, and three rows each of ``fact_trips`` and ``dim_zone``.
    """
    report = transform(*_landing(spark, root))
    keep(
        "transform_preview", snapshot=report.snapshot, audit=report.audit, fact_trips=report.fact_preview, dim_zone=report.zone_preview
    )
    return report.shapes


# --- loads ------------------------------------------------------------------------


def _star(spark: SparkSession, root: str) -> StarSchema:
    """The star schema of the raw Parquet trips.

    Clean rows are not cached: the star reads them twice (the value profile and
    the fact), and two column-pruned Parquet scans cost less than caching every
    column. The landing pipeline, whose rows come from parsed CSV text, caches.
    """
    return star_of(_clean(spark, root))


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Store the star schema twice in a new warehouse folder; counts after the rerun."""
    star = _star(spark, root).tables()
    target = shared_folder(spark, "warehouse")
    warehouse.full_refresh(spark, star, target).collect()
    return warehouse.full_refresh(spark, star, target)


def load_in_order(spark: SparkSession, root: str) -> DataFrame:
    star = _star(spark, root).tables()
    return warehouse.load_in_order(spark, star, shared_folder(spark, "warehouse"))


def load_star_schema(spark: SparkSession, root: str) -> DataFrame:
    star = _star(spark, root).tables()
    return warehouse.load_star_schema(spark, star, shared_folder(spark, "warehouse"))


def run_landing_to_warehouse_into(spark: SparkSession, lines: DataFrame, manifest: DataFrame, target: str) -> DataFrame:
    """The pipeline into ``target``: newest complete snapshot to a validated warehouse.

    The snapshot is resolved once and parsed once (cached while the star is
    built and loaded). The cleaning audit is stored with the tables as ``cleaning_audit``, and is
    a side output of ``run_landing_to_warehouse``, as is the name of the ``snapshot``.
    """
    snap = clean_snapshot(lines, manifest)
    try:
        audit = _held(spark, snap.audit)
        keep("run_landing_to_warehouse", snapshot=snap.snapshot, audit=audit)
        star = star_of(snap.rows)
        return _held(spark, warehouse.load_star_schema(spark, star.tables(), target, reports={"cleaning_audit": audit}))
    finally:
        snap.release()


def run_landing_to_warehouse(spark: SparkSession, root: str) -> DataFrame:
    lines, manifest = _landing(spark, root)
    return run_landing_to_warehouse_into(spark, lines, manifest, shared_folder(spark, "warehouse"))


def validate_star_schema(spark: SparkSession, root: str, snapshot: str = DEFAULT_VALIDATE_SNAPSHOT) -> DataFrame:
    """Constraint violations of the star built from one snapshot's readable lines.

    A dry run: nothing is written. The snapshot is parsed once and the fact
    computed once (both cached while the checks run); the report, one row per
    check, is computed before the caches are released.
    """
    lines, manifest = _landing(spark, root)
    parsed = landing.readable_rows(lines, manifest, snapshot).persist(StorageLevel.MEMORY_AND_DISK)
    fact = None
    try:
        raw = parsed.where(F.col("reason").isNull()).drop("reason")
        clean = trips.clean_trips(raw).rows
        dims = trips.build_dimensions(clean)
        fact = trips.assemble_fact(clean, dims.dim_zone, dims.dim_payment, dims.dim_taxi_type).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        tables = {
            "dim_zone": dims.dim_zone,
            "dim_payment": dims.dim_payment,
            "dim_taxi_type": dims.dim_taxi_type,
            "fact_trips": fact,
        }
        specs = [warehouse._with_ts(s, "timestamp_ntz") if s.name == "fact_trips" else s for s in STAR_SPECS]
        return _held(spark, warehouse.validate(tables, specs))
    finally:
        if fact is not None:
            fact.unpersist()
        parsed.unpersist()


def extract_and_land_into(spark: SparkSession, raw: DataFrame, landing_root: str, now: dt.datetime | None = None) -> DataFrame:
    """Land ``raw`` as a new snapshot; one row (snapshot, rows, column_names)."""
    path = files.land_snapshot(raw, landing_root, now)
    name = path.rsplit("/", 1)[-1]
    return raw.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
        F.lit(name).alias("snapshot"),
        "rows",
        F.array(*[F.lit(c) for c in raw.columns]).cast("array<string>").alias("column_names"),
    )


def extract_and_land(spark: SparkSession, root: str) -> DataFrame:
    """The extract job: raw trips landed as a new CSV snapshot in a fresh landing folder."""
    return extract_and_land_into(spark, raw_trips(spark, root), shared_folder(spark, "landing"))


def land_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Land raw trips as a new snapshot and return the snapshot read back, typed."""
    landing_root = shared_folder(spark, "landing")
    path = files.land_snapshot(raw_trips(spark, root), landing_root)
    return files.read_csv_snapshot(spark, path).select(*trips.TRIP_COLUMNS)


def stream_cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    """The cleaning audit kept by a streaming query over the raw trip files.

    A ``trip_records.parquet`` folder is streamed as it is; a single file is
    streamed from its folder with a file-name filter.
    """
    work = shared_folder(spark, "stream-audit")
    path = f"{root.rstrip('/')}/trip_records.parquet"
    source, glob = (path, None) if folders.is_folder(spark, path) else (root, "trip_records.parquet")
    return stream_audit.run_stream_audit(
        spark, source, f"{work}/audit", f"{work}/checkpoint", file_glob=glob
    )
