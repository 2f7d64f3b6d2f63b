"""Reports over clean trips, and jobs that compare or refresh what earlier runs stored.

Each report groups before it joins, so a zone or route that holds a large share of all
trips is combined where its rows lie and only small rows are shuffled.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import duration_minutes, timestamps_to_text
from starloom.operators import cleaning
from starloom.operators.joins import maybe_broadcast
from starloom.operators.keys import dimension_keys
from starloom.operators.local import settled
from starloom.plans import jobs, trips, warehouse
from starloom.plans.side_outputs import keep
from starloom.sources import csv_lines, files, landing

AMOUNTS = ("fare", "tip", "tolls", "total")
NATURAL = ("pickup_ts", "dropoff_ts", "pickup_zone", "dropoff_zone", "color")
DETAILS = ("payment", "passengers", "distance", *AMOUNTS)


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return trips.clean_trips(jobs.raw_trips(spark, root)).rows


def trips_per_zone(clean: DataFrame) -> DataFrame:
    """(zone, borough, role, trips) with the zone dimension's borough; no row for a role without trips."""
    first = F.struct("role", F.col("first_ord").isNull(), "first_ord", "borough")
    per_zone = trips.value_profile(clean, ("zone",)).groupBy(F.col("value").alias("zone")).agg(
        F.min_by("borough", first).alias("borough"),
        *[F.sum(F.when(F.col("role") == i, F.col("rows"))).alias(role) for i, role in enumerate(trips.ROLES)],
    )
    counts = F.array(*[F.struct(F.lit(role).alias("role"), F.col(role).alias("trips")) for role in trips.ROLES])
    return per_zone.select("zone", "borough", F.inline(counts)).where("trips > 0")


def zone_trip_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many clean trips start and end in each zone."""
    return trips_per_zone(_clean(spark, root))


def daily_revenue(clean: DataFrame) -> DataFrame:
    """Trips and income by pickup date, borough of the pickup zone, color and payment.

    Missing and NaN amounts add nothing. The date is the wall-clock date, in any session time zone.
    """
    amount = {c: F.coalesce(F.sum(F.when(~F.isnan(c), F.col(c))), F.lit(0.0)).alias(c) for c in AMOUNTS}
    per_zone = clean.groupBy(F.to_date("pickup").alias("pickup_date"), "pickup_zone", "color", "payment").agg(
        F.count("*").alias("trips"), *amount.values()
    )
    zones = trips.zone_first_borough(clean)
    return per_zone.join(zones, F.col("pickup_zone") == F.col("zone")).groupBy("pickup_date", "borough", "color", "payment").agg(
        F.sum("trips").alias("trips"), *[F.round(F.sum(c), 2).alias(c) for c in AMOUNTS]
    )


def revenue_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily trips and income by pickup borough, taxi color and payment."""
    return daily_revenue(_clean(spark, root))


def travel_times(clean: DataFrame) -> DataFrame:
    """(pickup_zone, dropoff_zone, trips, median_min, median_miles) with exact medians.

    Equal values are counted first, and the middle ones are found from running counts over
    the distinct values, which can spill, so no group of trips is held in memory.
    """
    route = ["pickup_zone", "dropoff_zone"]
    measures = {"median_min": "duration_min", "median_miles": "distance"}
    entries = [F.struct(F.lit(m).alias("measure"), F.when(~F.isnan(c), F.col(c)).alias("value")) for m, c in measures.items()]
    counts = clean.select(*route, F.inline(F.array(*entries))).groupBy(*route, "measure", "value").agg(F.count("*").alias("n"))
    own = Window.partitionBy(*route, "measure")
    upto = F.sum("n").over(own.orderBy(F.col("value").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0))
    known = F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).over(own), F.lit(0))
    ranked = counts.withColumns({"upto": upto, "known": known})

    def holds(rank: Column) -> Column:
        return (F.col("upto") - F.col("n") < rank) & (rank <= F.col("upto"))

    middle = holds(F.floor((F.col("known") + 1) / 2)) | holds(F.floor(F.col("known") / 2) + 1)
    return ranked.groupBy(*route).agg(
        F.sum(F.when(F.col("measure") == "median_min", F.col("n"))).alias("trips"),
        *[F.avg(F.when(middle & (F.col("measure") == m), F.col("value"))).alias(m) for m in measures],
    )


def zone_pair_travel_times(spark: SparkSession, root: str) -> DataFrame:
    """Typical duration and distance from each pickup zone to each drop-off zone."""
    return travel_times(_clean(spark, root))


def busiest_moments(clean: DataFrame) -> DataFrame:
    """(pickup_zone, day, peak, peak_from, trip_minutes): how many trips of a zone are under way at once, each day.

    Trips are cut at midnight. Every piece adds one at its start and takes one away at its end; changes at the
    same moment are summed up before the running count, so a zone and day costs at most as many rows as it
    has different moments, however many trips it holds. Trips without both times are left out.
    """
    last = F.expr("dropoff - INTERVAL '0.000001' SECOND")
    pieces = clean.where("pickup < dropoff").select("pickup_zone", "pickup", "dropoff", F.explode(F.sequence(F.to_date("pickup"), F.to_date(last))).alias("day"))
    midnight, next_midnight = F.col("day").cast("timestamp_ntz"), F.date_add("day", 1).cast("timestamp_ntz")
    pieces = pieces.select("pickup_zone", "day", F.greatest("pickup", midnight).alias("start"), F.least("dropoff", next_midnight).alias("end"))
    changes = F.array(
        F.struct(F.col("start").alias("moment"), F.lit(1).alias("change"), duration_minutes("start", "end").alias("minutes")),
        F.struct(F.col("end").alias("moment"), F.lit(-1).alias("change"), F.lit(0.0).alias("minutes")),
    )
    own = ["pickup_zone", "day"]
    moments = pieces.select(*own, F.inline(changes)).groupBy(*own, "moment").agg(F.sum("change").alias("change"), F.sum("minutes").alias("minutes"))
    running = moments.withColumn("n", F.sum("change").over(Window.partitionBy(*own).orderBy("moment")))
    return running.groupBy(*own).agg(
        F.max("n").alias("peak"), F.min_by("moment", F.struct(-F.col("n"), "moment")).alias("peak_from"), F.sum("minutes").alias("trip_minutes")
    )


def trips_under_way(spark: SparkSession, root: str) -> DataFrame:
    """How many taxis the demand of each zone ties up at once, day by day."""
    return busiest_moments(_clean(spark, root))


def compare_rules(raw: DataFrame, old: tuple[set[str], float], new: tuple[set[str], float]) -> DataFrame:
    """Daily fact rows and income by borough under two choices of removal rules, each with a speed limit.

    (pickup_date, borough, trips_old, total_old, trips_new, total_new). A zone's borough is the one that the
    dimension built from the same clean trips gives it. Missing and NaN totals add nothing.
    """
    sides = []
    for (steps, limit), here, other in ((old, "old", "new"), (new, "new", "old")):
        rules = [r for r in trips.removal_rules(limit) if r.step in steps]
        clean = cleaning.keep_clean(trips.prepared(raw), rules)
        per_zone = clean.groupBy(F.to_date("pickup").alias("pickup_date"), "pickup_zone").agg(
            F.count("*").alias(f"trips_{here}"), F.sum(F.when(~F.isnan("total"), F.col("total"))).alias(f"total_{here}")
        )
        boroughs = per_zone.join(trips.zone_first_borough(clean), F.col("pickup_zone") == F.col("zone"))
        sides.append(boroughs.withColumns({f"trips_{other}": F.lit(0).cast("long"), f"total_{other}": F.lit(0.0)}))
    return sides[0].unionByName(sides[1]).groupBy("pickup_date", "borough").agg(
        *[c for side in ("old", "new") for c in (
            F.sum(f"trips_{side}").alias(f"trips_{side}"), F.round(F.coalesce(F.sum(f"total_{side}"), F.lit(0.0)), 2).alias(f"total_{side}")
        )]
    )


def rule_change_impact(
    spark: SparkSession, root: str, old: tuple[str, ...] = ("R2", "R3", "R4", "R5"), new: tuple[str, ...] = ("R2", "R3"),
    speed_limits: tuple[float, float] = (trips.SPEED_LIMIT_MPH, trips.SPEED_LIMIT_MPH),
) -> DataFrame:
    """What dropping cleaning rules R4 and R5 (or another choice) does to daily trips and income."""
    return compare_rules(jobs.raw_trips(spark, root), (set(old), speed_limits[0]), (set(new), speed_limits[1]))


def compare_snapshots(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Trips of which a complete snapshot and the next one hold different numbers of copies.

    Unreadable lines are left out. Rows of a snapshot count for the pair it begins and
    against the pair it ends, so one aggregate over the parsed lines compares all pairs.
    """
    names = landing.complete_snapshots(manifest)
    order = Window.orderBy("snapshot")  # one row for each snapshot
    pairs = names.select("snapshot", F.lead("snapshot").over(order).alias("next_snapshot")).where("next_snapshot IS NOT NULL")
    sides = pairs.select(F.col("snapshot").alias("side"), "*", F.lit(1).alias("sign")).unionByName(
        pairs.select(F.col("next_snapshot").alias("side"), "*", F.lit(-1).alias("sign"))
    )
    listed = landing.data_files(manifest).withColumnRenamed("snapshot", "side").join(sides, "side").drop("side")
    listed = maybe_broadcast(listed, listed.count())
    parsed = csv_lines.parse_lines(lines.join(listed.select("path"), "path", "left_semi")).where("reason IS NULL")
    net = parsed.join(listed, "path").groupBy("snapshot", "next_snapshot", *trips.CSV_COLUMNS).agg(F.sum("sign").alias("net"))
    return net.where("net <> 0").select(
        "snapshot", "next_snapshot", F.when(F.col("net") > 0, "lost").otherwise("gained").alias("change"),
        F.abs("net").alias("copies"), *trips.CSV_COLUMNS,
    )


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """What each landed extract lost and gained against the one before it."""
    return compare_snapshots(jobs.table(spark, root, "relanded_lines"), jobs.table(spark, root, "relanded_manifest"))


def _first_ids(dim: DataFrame, key: str, id_name: str) -> DataFrame:
    """Each value of a stored dimension with its smallest id."""
    return dim.where(F.col(id_name).isNotNull()).groupBy(key).agg(F.min(id_name).alias(id_name))


def _text_of(fact: DataFrame, dim: DataFrame, id_name: str, key: str, on: str, out: str) -> DataFrame:
    """``fact`` with the dimension text of a key, null without a parent."""
    side = dim.groupBy(F.col(id_name).alias("_id")).agg(F.min(key).alias(out))
    return fact.join(maybe_broadcast(side, side.count()), F.col(on) == F.col("_id"), "left").drop("_id", on)


def reconcile(stored: DataFrame, built: DataFrame) -> DataFrame:
    """Match two facts, whose keys are texts, by times, zones and color.

    Each group of equal natural columns is removed, added, changed in its details, renumbered
    or the same. Details are compared as multisets: equal rows of both sides cancel in counts.
    """
    columns = [*NATURAL, *DETAILS, "trip_id"]
    both = stored.select(*columns, F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(
        built.select(*columns, F.lit(0).alias("old"), F.lit(1).alias("new"))
    )
    rows = both.groupBy(*columns).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    details = rows.groupBy(*NATURAL, *DETAILS).agg(
        F.sum("old").alias("old"), F.sum("new").alias("new"), F.max(F.col("old") != F.col("new")).alias("moved"),
        F.min(F.when(F.col("old") > 0, F.col("trip_id"))).alias("stored_id"), F.min(F.when(F.col("new") > 0, F.col("trip_id"))).alias("built_id"),
    )
    groups = details.groupBy(*NATURAL).agg(
        F.sum("old").alias("stored_rows"), F.sum("new").alias("built_rows"), F.max(F.col("old") != F.col("new")).alias("changed"),
        F.max("moved").alias("moved"), F.min("stored_id").alias("stored_id"), F.min("built_id").alias("built_id"),
    )
    status = F.when(F.col("built_rows") == 0, "removed").when(F.col("stored_rows") == 0, "added").when(F.col("changed"), "changed")
    return groups.select(
        *NATURAL, status.when(F.col("moved"), "renumbered").otherwise("same").alias("status"), "stored_rows", "built_rows", "stored_id", "built_id"
    )


def fact_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Which trips of the stored fact a fresh build changes, renumbers, adds or removes."""
    zone, payment, taxi, stored = (jobs.table(spark, root, f"prior_{t}") for t in ("zone", "payment", "taxi_type", "trip"))
    for role in trips.ROLES:
        stored = _text_of(stored, zone, "zone_id", "zone", f"{role}_zone_id", f"{role}_zone")
    stored = _text_of(stored, payment, "payment_id", "payment", "payment_id", "payment")
    stored = _text_of(stored, taxi, "taxi_type_id", "color", "taxi_type_id", "color")
    # Dimensions hold each value once, so a fresh fact's texts are those of its clean trips.
    built = trips.fact_keys(_clean(spark, root)).withColumnsRenamed({"pickup": "pickup_ts", "dropoff": "dropoff_ts"})
    return reconcile(timestamps_to_text(stored), timestamps_to_text(built))


def extended_dimension(stored: DataFrame, built: DataFrame, key: str, id_name: str) -> DataFrame:
    """``stored`` unchanged, followed by the values only ``built`` has, numbered on from its greatest id."""
    known = stored.where(F.col(id_name).isNotNull()).select(F.col(key).alias("_known")).distinct()
    new = built.drop(id_name).join(known, F.col(key).eqNullSafe(F.col("_known")), "left_anti")
    last = stored.agg(F.max(id_name)).first()[0] or 0
    numbered = dimension_keys(new, key, id_name).withColumn(id_name, F.col(id_name) + F.lit(last))
    return stored.select(*built.columns).unionByName(numbered.select(*built.columns))


def refresh_with_kept_keys(spark: SparkSession, clean: DataFrame, stored: dict[str, DataFrame], target: str) -> DataFrame:
    """Store ``clean`` as a star in the warehouse ``target`` where every value of the ``stored`` dimensions keeps its id.

    Dimensions are written first and read back, so the fact is keyed by just what was stored. The
    four tables become current together; ``stored`` may be those of ``target`` itself. Returns the stored fact.
    """
    built = trips.build_dimensions(clean)
    *dimension_specs, fact_spec = warehouse.STAR_SPECS
    sides, version = [], warehouse.new_version(target)
    for spec in dimension_specs:
        key = spec.unique[0]
        dim = extended_dimension(stored[spec.name], getattr(built, spec.name), key, spec.primary_key)
        sides.append(_first_ids(warehouse.write_table(dim, spec, version), key, spec.primary_key))
    fact = trips.assemble_fact(clean, *sides, profile=built.profile)
    kept = warehouse.write_table(timestamps_to_text(fact), fact_spec, version)
    warehouse.commit(spark, version)
    return kept


def refresh_keeping_keys(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the warehouse with current trips while stored dimension values keep their keys."""
    stored = {f"dim_{t}": jobs.table(spark, root, f"prior_{t}") for t in ("zone", "payment", "taxi_type")}
    fact = refresh_with_kept_keys(spark, _clean(spark, root), stored, jobs.shared_folder(spark, "warehouse"))
    return fact.select("trip_id", *trips.FACT_KEYS)


def load_newest_snapshot(spark: SparkSession, landing_root: str, target: str) -> DataFrame:
    """Load the newest complete snapshot of a landing folder into the warehouse ``target``.

    The cleaning audit is stored with the tables and is a side output of ``extract_to_warehouse``, as are
    the ``snapshot`` and the ``loaded`` row counts. A rejected load leaves earlier tables as they were. Returns the stored fact.
    """
    path = files.latest_snapshot_path(spark, landing_root)
    raw = files.read_csv_snapshot(spark, path).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cleaned = trips.clean_trips(raw)
        audit = settled(cleaned.audit)
        star = trips.build_star_schema(cleaned.rows)
        loaded = warehouse.load_star_schema(spark, star.tables(), target, reports={"cleaning_audit": audit})
        keep("extract_to_warehouse", snapshot=path.rsplit("/", 1)[-1], audit=audit, loaded=settled(loaded))
    finally:
        raw.unpersist()
    return warehouse.read_table(spark, target, "fact_trips")


def extract_to_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Land the raw trips as a CSV snapshot, then load the newest snapshot into a new warehouse."""
    landing_root = jobs.shared_folder(spark, "landing")
    files.land_snapshot(jobs.raw_trips(spark, root), landing_root)
    return load_newest_snapshot(spark, landing_root, jobs.shared_folder(spark, "warehouse"))
