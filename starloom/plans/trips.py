"""The taxi-trip model: raw schema, cleaning rules, dimensions and the trip fact.

This is the one module that knows about trips. Everything it does is composed
from the generic operators in :mod:`starloom.operators` and the column
expressions in :mod:`starloom.functions`, so the whole transform is a handful of
lazy plans over one clean input:

- cleaning is a single narrow stage (imputation, two derived measures and four
  filters) with the audit as one aggregate over the same rows;
- each dimension is a partial aggregate, small by nature, numbered in one task
  once its size is checked;
- the fact is the clean rows with broadcast lookups and one shuffle to number
  trips without gaps.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from starloom.functions import duration_minutes, nan_to_null, round_half_even, speed_mph
from starloom.operators import cleaning
from starloom.operators.cleaning import Rule
from starloom.operators.joins import checked_lookup_side, lookup
from starloom.operators.keys import dimension_keys, order_bucket, sequential_ids
from starloom.operators.local import settled
from starloom.operators.modelling import build_simple_dim, dedupe_keep_first, union_roles

# Columns of a trip as landed in CSV, in file order.
CSV_COLUMNS = (
    "pickup", "dropoff", "passengers", "distance", "fare", "tip", "tolls", "total",
    "color", "payment", "pickup_zone", "dropoff_zone", "pickup_borough", "dropoff_borough",
)
TIMESTAMP_COLUMNS = ("pickup", "dropoff")
INTEGER_COLUMNS = ("passengers",)
DOUBLE_COLUMNS = ("distance", "fare", "tip", "tolls", "total")
TEXT_COLUMNS = ("color", "payment", "pickup_zone", "dropoff_zone", "pickup_borough", "dropoff_borough")
# The raw trip: a row order key followed by the CSV columns.
TRIP_COLUMNS = ("row_ord",) + CSV_COLUMNS
# Categoricals that rule R1 imputes. The taxi color is deliberately not imputed.
IMPUTED_COLUMNS = ("payment", "pickup_zone", "dropoff_zone", "pickup_borough", "dropoff_borough")
UNKNOWN = "Unknown"
SPEED_LIMIT_MPH = 60.0
MEASURES = ("duration_min", "speed_mph")
CLEAN_COLUMNS = TRIP_COLUMNS + MEASURES


def _type_of(name: str):
    if name == "row_ord" or name in INTEGER_COLUMNS:
        return LongType()
    if name in TIMESTAMP_COLUMNS:
        return TimestampNTZType()
    if name in DOUBLE_COLUMNS:
        return DoubleType()
    return StringType()


TRIP_SCHEMA = StructType([StructField(c, _type_of(c), True) for c in TRIP_COLUMNS])

PICKUP_ROLE = {"pickup_zone": "zone", "pickup_borough": "borough"}
DROPOFF_ROLE = {"dropoff_zone": "zone", "dropoff_borough": "borough"}
ROLES = {"pickup": PICKUP_ROLE, "dropoff": DROPOFF_ROLE}

FACT_COLUMNS = (
    "trip_id", "pickup_ts", "dropoff_ts", "pickup_zone_id", "dropoff_zone_id", "payment_id",
    "taxi_type_id", "passengers", "distance", "fare", "tip", "tolls", "total",
    "duration_min", "speed_mph",
)
FACT_KEYS = ("pickup_zone_id", "dropoff_zone_id", "payment_id", "taxi_type_id")
STAR_TABLES = ("dim_zone", "dim_payment", "dim_taxi_type", "fact_trips")


def read_trips(spark, path: str) -> DataFrame:
    """Raw trips from Parquet with the declared schema, unchanged.

    ``row_ord`` must be present: it is the row order that later steps use for
    first rows and trip ids. Only columns a later step asks for are read.
    """
    return spark.read.schema(TRIP_SCHEMA).parquet(path)


def with_measures(df: DataFrame) -> DataFrame:
    """Add unrounded ``duration_min`` and ``speed_mph`` (speed before any removal)."""
    return df.withColumn("duration_min", duration_minutes("pickup", "dropoff")).withColumn(
        "speed_mph", speed_mph("distance", "duration_min")
    )


def removal_rules(speed_limit: float = SPEED_LIMIT_MPH) -> list[Rule]:
    """Rules R2..R5 in the order they apply. A missing measure never removes a row.

    The keep-predicates of R4 and R5 are null-safe comparisons on stored columns,
    so they reach a Parquet scan as pushed filters.
    """
    duration = F.col("duration_min")
    speed = nan_to_null("speed_mph")
    distance = F.col("distance")
    passengers = F.col("passengers")
    return [
        Rule("R2", "duration_min <= 0", duration <= 0, duration.isNull() | (duration > 0)),
        Rule(
            "R3",
            f"speed_mph > {speed_limit:g}",
            speed > F.lit(speed_limit),
            speed.isNull() | (speed <= F.lit(speed_limit)),
        ),
        Rule("R4", "distance = 0", distance == 0.0, ~distance.eqNullSafe(F.lit(0.0))),
        Rule("R5", "passengers = 0", passengers == 0, ~passengers.eqNullSafe(F.lit(0))),
    ]


def impute_categoricals(df: DataFrame, value: str = UNKNOWN) -> DataFrame:
    """Rule R1: NULL payment, zones and boroughs become ``value``; no row is dropped."""
    return cleaning.impute(df, IMPUTED_COLUMNS, value)


def prepared(df: DataFrame, impute_value: str = UNKNOWN) -> DataFrame:
    """Raw trips with R1 applied and both measures derived; no row removed yet."""
    return with_measures(impute_categoricals(df, impute_value))


@dataclass
class Cleaned:
    """Clean trips and the audit that accounts for every raw row."""

    rows: DataFrame
    audit: DataFrame


def cleaning_audit(df: DataFrame, speed_limit: float = SPEED_LIMIT_MPH) -> DataFrame:
    """Six rows (step, rule, unit, n): R1 cells imputed, rows removed by R2..R5, rows left.

    Rules apply in order, so each row counts once under the first rule it
    breaks, and R2+R3+R4+R5+final equals the raw row count. One aggregate over
    one scan; a rule with no hits shows 0.
    """
    rules = removal_rules(speed_limit)
    labelled = cleaning.label_rows(with_measures(df), rules)
    return cleaning.audit_counts(labelled, rules, IMPUTED_COLUMNS)


def clean_trips(df: DataFrame, speed_limit: float = SPEED_LIMIT_MPH) -> Cleaned:
    """Impute, derive, filter; the audit of the same input comes alongside.

    The clean rows are one narrow stage with no shuffle. The input DataFrame is
    not modified.
    """
    rules = removal_rules(speed_limit)
    rows = cleaning.keep_clean(prepared(df), rules).select(*df.columns, *MEASURES)
    return Cleaned(rows=rows, audit=cleaning_audit(df, speed_limit))


def clean_and_count(df: DataFrame, speed_limit: float = SPEED_LIMIT_MPH) -> tuple[DataFrame, Callable[[], DataFrame]]:
    """The rows of :func:`clean_trips`, and a function that gives their audit once they were computed.

    Both come from one scan. It reads every row, as the audit counts them all, so no rule becomes a filter
    of the scan; use :func:`clean_trips` where only the rows are needed.
    """
    rules = removal_rules(speed_limit)
    labelled, audit = cleaning.counted(cleaning.label_rows(with_measures(df), rules), rules, IMPUTED_COLUMNS)
    kept = labelled.where(F.col(cleaning.STEP_COLUMN).isNull()).select(*df.columns, *MEASURES)
    return impute_categoricals(kept), audit


def rejected_trips(df: DataFrame, speed_limit: float = SPEED_LIMIT_MPH) -> DataFrame:
    """Every removed raw trip with the first rule it broke and its unrounded measures."""
    rules = removal_rules(speed_limit)
    labelled = cleaning.label_rows(with_measures(df), rules)
    return cleaning.rejected_rows(labelled).select("row_ord", "step", *MEASURES)


def zone_roles(clean: DataFrame) -> DataFrame:
    """(row_ord, role, zone, borough): role 0 for every pickup, 1 for every drop-off."""
    return union_roles(clean, [PICKUP_ROLE, DROPOFF_ROLE])


def zone_first_borough(clean: DataFrame) -> DataFrame:
    """(zone, borough): the borough of each zone's first row, pickups before drop-offs."""
    return dedupe_keep_first(zone_roles(clean), "zone", ["borough"], ["role", "row_ord"])


def build_dim_zone(clean: DataFrame) -> DataFrame:
    """The zone dimension both roles share: (zone_id, zone, borough), ids in zone order."""
    return dimension_keys(zone_first_borough(clean), "zone", "zone_id").select("zone_id", "zone", "borough")


def build_dim_payment(clean: DataFrame) -> DataFrame:
    return build_simple_dim(clean, "payment", "payment_id")


def build_dim_taxi_type(clean: DataFrame) -> DataFrame:
    return build_simple_dim(clean, "color", "taxi_type_id")


# Where each dimension's natural key (and the zone's borough) comes from:
# (dimension, role, value column, borough column or None).
PROFILE_SOURCES = (
    ("zone", 0, "pickup_zone", "pickup_borough"),
    ("zone", 1, "dropoff_zone", "dropoff_borough"),
    ("payment", 0, "payment", None),
    ("color", 0, "color", None),
)
# Rows are also counted by their place in the row order, for numbering them later.
ORDER = "order"


def value_profile(clean: DataFrame, dims: tuple[str, ...] = ("zone", "payment", "color", ORDER)) -> DataFrame:
    """One row per (dim, role, value, borough) of the clean rows, with row statistics.

    Columns: ``dim``, ``role``, ``value``, ``borough``, ``first_ord`` and
    ``last_ord`` (smallest and largest ``row_ord``) and ``rows``. Every clean
    row yields one entry per source in :data:`PROFILE_SOURCES`, and one for the
    bucket of its ``row_ord``. A hash aggregate combines them map-side, so one scan of
    the clean rows feeds every dimension, the fact's numbering and its key check. The
    result has one row per distinct natural key (per borough, for zones) and one per
    bucket of up to 262,144 rows, and a zone holding a large share of the trips is
    summed before the shuffle.
    """
    entries = [
        F.struct(
            F.lit(dim).alias("dim"),
            F.lit(role).cast("long").alias("role"),
            F.col(value).alias("value"),
            (F.col(borough) if borough else F.lit(None).cast("string")).alias("borough"),
            F.col("row_ord").alias("row_ord"),
        )
        for dim, role, value, borough in PROFILE_SOURCES
        if dim in dims
    ]
    if ORDER in dims:
        nothing = F.lit(None).cast("string")
        entries.append(F.struct(
            F.lit(ORDER).alias("dim"), F.lit(0).cast("long").alias("role"),
            order_bucket("row_ord").cast("string").alias("value"), nothing.alias("borough"), F.col("row_ord").alias("row_ord"),
        ))
    return (
        clean.select(F.inline(F.array(*entries)))
        .groupBy("dim", "role", "value", "borough")
        .agg(
            F.min("row_ord").alias("first_ord"),
            F.max("row_ord").alias("last_ord"),
            F.count(F.lit(1)).cast("long").alias("rows"),
        )
    )


def _profile_part(profile: DataFrame, dim: str, role: int | None = None) -> DataFrame:
    part = profile.where(F.col("dim") == F.lit(dim))
    return part if role is None else part.where(F.col("role") == F.lit(role))


def zone_first_borough_of(profile: DataFrame) -> DataFrame:
    """(zone, borough) from a value profile: the borough of each zone's first role row."""
    rows = _profile_part(profile, "zone").select(
        F.col("value").alias("zone"), "borough", "role", F.col("first_ord").alias("row_ord")
    )
    return dedupe_keep_first(rows, "zone", ["borough"], ["role", "row_ord"])


@dataclass
class Dimensions:
    """The three dimensions and the value profile they were built from."""

    dim_zone: DataFrame
    dim_payment: DataFrame
    dim_taxi_type: DataFrame
    profile: DataFrame


def build_dimensions(clean: DataFrame) -> Dimensions:
    """All three dimensions from one scan of ``clean`` (through :func:`value_profile`).

    The profile is small, and is computed once for the dimensions, the fact
    check and the numbering that read it.
    """
    profile = settled(value_profile(clean))
    dim_zone = dimension_keys(zone_first_borough_of(profile), "zone", "zone_id").select("zone_id", "zone", "borough")
    payments = _profile_part(profile, "payment").select(F.col("value").alias("payment"))
    colors = _profile_part(profile, "color").select(F.col("value").alias("color"))
    dim_payment = build_simple_dim(payments, "payment", "payment_id").select("payment_id", "payment")
    dim_taxi_type = build_simple_dim(colors, "color", "taxi_type_id").select("taxi_type_id", "color")
    return Dimensions(dim_zone, dim_payment, dim_taxi_type, profile)


def zone_borough_conflicts(clean: DataFrame) -> DataFrame:
    """Zones seen with two or more boroughs, their role-row count and the borough kept.

    Both the counts and the kept borough come from one zone profile of the clean
    rows, so the rows are scanned once.
    """
    profile = settled(value_profile(clean, ("zone",)))
    per_pair = profile.groupBy(F.col("value").alias("zone"), "borough").agg(F.sum("rows").alias("_n"))
    per_zone = per_pair.groupBy("zone").agg(
        F.count(F.lit(1)).cast("long").alias("n_boroughs"),
        F.sum("_n").cast("long").alias("n_rows"),
    )
    conflicts = per_zone.where(F.col("n_boroughs") >= 2)
    kept = zone_first_borough_of(profile).withColumnRenamed("borough", "borough_kept")
    return conflicts.join(kept, "zone").select("zone", "n_boroughs", "n_rows", "borough_kept")


def dropoff_only_zones(clean: DataFrame) -> DataFrame:
    """Drop-off zones that no clean row has as a pickup, with their clean-row count."""
    pickups = clean.select(F.col("pickup_zone").alias("zone")).distinct()
    dropoffs = clean.groupBy(F.col("dropoff_zone").alias("zone")).agg(
        F.count(F.lit(1)).cast("long").alias("n_trips")
    )
    return dropoffs.join(pickups, dropoffs["zone"].eqNullSafe(pickups["zone"]), "left_anti")


def fact_keys(clean: DataFrame, profile: DataFrame | None = None, buckets: int | None = None) -> DataFrame:
    """Clean rows numbered 1..N without gaps in row order, as ``trip_id``.

    With a value profile of ``clean``, the rows are read once; without one, a narrow scan counts them first.
    """
    counts = None if profile is None else _profile_part(profile, ORDER).select(F.col("value").cast("long").alias("bucket"), "rows")
    return sequential_ids(clean, "row_ord", "trip_id", counts=counts, buckets=buckets)


def lookup_role_keys(df: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Add ``pickup_zone_id`` and ``dropoff_zone_id`` by exact zone name; borough ignored.

    The zone table is checked once and serves both roles.
    """
    side = checked_lookup_side(dim_zone.select("zone", "zone_id"), "zone", "dim_zone")
    out = lookup(df, side, "zone", "zone_id", on="pickup_zone", out="pickup_zone_id", checked=True)
    return lookup(out, side, "zone", "zone_id", on="dropoff_zone", out="dropoff_zone_id", checked=True)


def lookup_payment(df: DataFrame, dim_payment: DataFrame) -> DataFrame:
    return lookup(df, dim_payment, "payment", "payment_id", what="dim_payment")


def lookup_taxi_type(df: DataFrame, dim_taxi_type: DataFrame) -> DataFrame:
    return lookup(df, dim_taxi_type, "color", "taxi_type_id", what="dim_taxi_type")


def project_fact(keyed: DataFrame) -> DataFrame:
    """The fifteen fact columns in declared order, timestamps renamed, measures rounded."""
    return keyed.select(
        "trip_id",
        F.col("pickup").alias("pickup_ts"),
        F.col("dropoff").alias("dropoff_ts"),
        *FACT_KEYS,
        "passengers", "distance", "fare", "tip", "tolls", "total",
        round_half_even("duration_min").alias("duration_min"),
        round_half_even("speed_mph").alias("speed_mph"),
    )


class UnresolvedKeysError(ValueError):
    """A fact row carries a NULL foreign key after the lookups."""


def unresolved_keys(fact: DataFrame) -> DataFrame:
    """One row ``n``: NULL cells among the four fact foreign keys."""
    return cleaning.count_null_cells(fact, FACT_KEYS)


def key_lookups(
    clean: DataFrame, dim_zone: DataFrame, dim_payment: DataFrame, dim_taxi_type: DataFrame
) -> DataFrame:
    """Clean rows with their four foreign keys; every lookup is a narrow broadcast join."""
    return lookup_taxi_type(lookup_payment(lookup_role_keys(clean, dim_zone), dim_payment), dim_taxi_type)


def assemble_fact(
    clean: DataFrame,
    dim_zone: DataFrame,
    dim_payment: DataFrame,
    dim_taxi_type: DataFrame,
    profile: DataFrame | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Keys, trip ids and rounding, without the resolution check.

    Keys are looked up before the rows are numbered, so the one shuffle of the
    numbering moves integer keys rather than zone and payment text. The rows are counted
    by the profile, or by a scan of their own that looks nothing up.
    """
    profile = profile if profile is not None else value_profile(clean, (ORDER,))
    return project_fact(fact_keys(key_lookups(clean, dim_zone, dim_payment, dim_taxi_type), profile, buckets))


def fact_checks(
    profile: DataFrame, dim_zone: DataFrame, dim_payment: DataFrame, dim_taxi_type: DataFrame
) -> tuple[int, int]:
    """Unresolved key cells the fact would hold, and the number of its ``row_ord`` buckets, in one job.

    A key cell stays NULL exactly when its value (NULL matching NULL) has no row
    in the dimension, so the count is the profile rows of each key role that an
    anti-join finds missing from the dimension, weighted by their row counts.
    """
    pieces = _profile_part(profile, ORDER).select(F.lit(0).cast("long").alias("missing"), F.lit(1).alias("bucket"))
    for dim, table, key in (("zone", dim_zone, "zone"), ("payment", dim_payment, "payment"), ("color", dim_taxi_type, "color")):
        part, parents = _profile_part(profile, dim), table.select(F.col(key).alias("_parent"))
        missing = part.join(parents, part["value"].eqNullSafe(parents["_parent"]), "left_anti")
        pieces = pieces.unionByName(missing.select(F.col("rows").alias("missing"), F.lit(0).alias("bucket")))
    row = pieces.agg(F.sum("missing").alias("missing"), F.sum("bucket").alias("buckets")).first()
    return int(row["missing"] or 0), int(row["buckets"] or 0)


def build_fact(
    clean: DataFrame,
    dim_zone: DataFrame,
    dim_payment: DataFrame,
    dim_taxi_type: DataFrame,
    profile: DataFrame | None = None,
) -> DataFrame:
    """The trip fact; raises :class:`UnresolvedKeysError` when any key would stay NULL.

    The check and the row counts that numbering needs are read from the value
    profile of ``clean`` (pass the one the dimensions came from to skip its scan), so
    the fact's rows are computed once, by whatever consumes it, with one shuffle.
    """
    profile = profile if profile is not None else settled(value_profile(clean))
    n, buckets = fact_checks(profile, dim_zone, dim_payment, dim_taxi_type)
    if n:
        raise UnresolvedKeysError(f"{n} foreign key cell(s) of fact_trips did not resolve")
    return assemble_fact(clean, dim_zone, dim_payment, dim_taxi_type, profile, buckets)


@dataclass
class StarSchema:
    dim_zone: DataFrame
    dim_payment: DataFrame
    dim_taxi_type: DataFrame
    fact_trips: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STAR_TABLES}


def build_star_schema(clean: DataFrame) -> StarSchema:
    """All four tables from the same clean rows.

    The dimensions and the fact's checks share one value profile (one scan of
    ``clean``); the fact itself is one more scan with one shuffle when stored.
    """
    dims = build_dimensions(clean)
    fact = build_fact(clean, dims.dim_zone, dims.dim_payment, dims.dim_taxi_type, profile=dims.profile)
    return StarSchema(dims.dim_zone, dims.dim_payment, dims.dim_taxi_type, fact)
