"""The trip warehouse: declared tables, their constraint checks and the full-refresh load.

Parquet enforces no key or NOT NULL constraint, so the declaration below drives
set-based checks that count violations (:mod:`starloom.operators.checks`). A
load validates everything first and raises before writing anything, so a bad
build can never empty the warehouse.

Every load writes its tables into a version folder of their own, parents first, each with exactly
its declared columns and types. Only when all are complete does an empty marker file, whose name
holds a number and the version, make them current. Creating it is one atomic step, so readers see the
tables of the load before or all of the new ones, and a stop half-way leaves nothing but an
unused folder. Older versions stay until their owner deletes them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import timestamps_to_text
from starloom.operators import checks
from starloom.operators.checks import Check, ForeignKey
from starloom.sources import folders

COMMITS, VERSIONS = "commits", "versions"


@dataclass(frozen=True)
class TableSpec:
    """One declared table: columns with SQL types, primary key, unique and foreign keys."""

    name: str
    columns: tuple[tuple[str, str], ...]
    primary_key: str
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def non_key_columns(self) -> list[str]:
        return [c for c, _ in self.columns if c != self.primary_key]

    def conform(self, df: DataFrame) -> DataFrame:
        """Columns chosen by name in declared order and cast to the declared types."""
        return df.select(*[F.col(c).cast(t).alias(c) for c, t in self.columns])


def _fact_columns(ts_type: str) -> tuple[tuple[str, str], ...]:
    return (
        ("trip_id", "bigint"),
        ("pickup_ts", ts_type),
        ("dropoff_ts", ts_type),
        ("pickup_zone_id", "bigint"),
        ("dropoff_zone_id", "bigint"),
        ("payment_id", "bigint"),
        ("taxi_type_id", "bigint"),
        ("passengers", "bigint"),
        ("distance", "double"),
        ("fare", "double"),
        ("tip", "double"),
        ("tolls", "double"),
        ("total", "double"),
        ("duration_min", "double"),
        ("speed_mph", "double"),
    )


def warehouse_specs(
    zone: str = "dim_zone",
    payment: str = "dim_payment",
    taxi_type: str = "dim_taxi_type",
    fact: str = "fact_trips",
    fact_ts_type: str = "string",
) -> list[TableSpec]:
    """The four tables in load order (parents first) under the given names.

    Stored fact timestamps are text; a freshly built fact still holds
    ``timestamp_ntz`` until the load formats it.
    """
    return [
        TableSpec(zone, (("zone_id", "bigint"), ("zone", "string"), ("borough", "string")), "zone_id", ("zone",)),
        TableSpec(payment, (("payment_id", "bigint"), ("payment", "string")), "payment_id", ("payment",)),
        TableSpec(taxi_type, (("taxi_type_id", "bigint"), ("color", "string")), "taxi_type_id", ("color",)),
        TableSpec(
            fact,
            _fact_columns(fact_ts_type),
            "trip_id",
            (),
            (
                ForeignKey("pickup_zone_id", zone, "zone_id"),
                ForeignKey("dropoff_zone_id", zone, "zone_id"),
                ForeignKey("payment_id", payment, "payment_id"),
                ForeignKey("taxi_type_id", taxi_type, "taxi_type_id"),
            ),
        ),
    ]


STAR_SPECS = warehouse_specs()
STORED_SPECS = warehouse_specs("wh_zone", "wh_payment", "wh_taxi_type", "wh_trip")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(tables: dict[str, DataFrame], specs: list[TableSpec]) -> DataFrame:
    """(table_name, column_name, violations) for every non-key column; NaN counts as NULL."""
    return _union([checks.not_null_violations(tables[s.name], s.name, s.non_key_columns) for s in specs])


def check_primary_key(tables: dict[str, DataFrame], specs: list[TableSpec]) -> DataFrame:
    """(table_name, column_name, violations): NULL plus repeated ids per table."""
    return _union([checks.primary_key_violations(tables[s.name], s.name, s.primary_key) for s in specs])


def check_unique(tables: dict[str, DataFrame], specs: list[TableSpec]) -> DataFrame:
    """(table_name, column_name, violations): repeated non-null natural keys."""
    return _union(
        [checks.unique_violations(tables[s.name], s.name, c) for s in specs for c in s.unique]
    )


def check_foreign_keys(tables: dict[str, DataFrame], specs: list[TableSpec]) -> DataFrame:
    """(table_name, column_name, violations, parent): non-null keys without a parent row."""
    return _union(
        [
            checks.foreign_key_violations(tables[s.name], s.name, list(s.foreign_keys), tables)
            for s in specs
            if s.foreign_keys
        ]
    )


def zone_keys(specs: list[TableSpec]) -> tuple[TableSpec, list[ForeignKey]]:
    fact = specs[-1]
    return fact, [fk for fk in fact.foreign_keys if fk.column in ("pickup_zone_id", "dropoff_zone_id")]


def count_orphan_rows(tables: dict[str, DataFrame], specs: list[TableSpec], total: str | None = None) -> DataFrame:
    """One row ``n``: fact rows whose pickup or drop-off zone key has no zone row; ``total`` adds all fact rows."""
    fact, fks = zone_keys(specs)
    return checks.orphan_rows(tables[fact.name], fks, tables, total)


def orphan_key_values(tables: dict[str, DataFrame], specs: list[TableSpec]) -> DataFrame:
    """(column_name, key_value, rows) for each fact key value with no parent row."""
    fact = specs[-1]
    return checks.orphan_key_values(tables[fact.name], list(fact.foreign_keys), tables)


def declared_checks(specs: list[TableSpec], orphan_rows: bool = False) -> list[Check]:
    """Every constraint of the declared tables; ``orphan_rows`` adds the fact rows without a zone."""
    found = [Check(s.name, "not_null", (c,)) for s in specs for c in s.non_key_columns]
    found += [Check(s.name, "primary_key", (s.primary_key,)) for s in specs]
    found += [Check(s.name, "unique", (c,)) for s in specs for c in s.unique]
    found += [Check(s.name, "foreign_key", (fk.column,), fk) for s in specs for fk in s.foreign_keys]
    if orphan_rows:
        fact, fks = zone_keys(specs)
        found.append(Check(fact.name, "orphan_rows", tuple(fk.column for fk in fks), fks[0]))
    return found


def validate(tables: dict[str, DataFrame], specs: list[TableSpec], orphan_rows: bool = False) -> DataFrame:
    """All constraint checks as (table_name, check_name, column_name, violations), the fact read once."""
    return checks.count_violations(tables, declared_checks(specs, orphan_rows))


class ConstraintViolation(ValueError):
    """A table about to be loaded breaks a declared constraint."""


def assert_valid(tables: dict[str, DataFrame], specs: list[TableSpec]) -> None:
    """Raise :class:`ConstraintViolation` listing every non-zero check."""
    report = validate(tables, specs).where(F.col("violations") > 0).collect()
    if report:
        detail = "; ".join(
            f"{r['table_name']}.{r['column_name']} {r['check_name']}: {r['violations']}" for r in report
        )
        raise ConstraintViolation(f"load refused, nothing written: {detail}")


def new_version(warehouse: str) -> str:
    """The folder of a new set of tables, which no reader sees before :func:`commit`."""
    return f"{warehouse.rstrip('/')}/{VERSIONS}/{uuid.uuid4().hex}"


def commit(spark: SparkSession, version: str) -> None:
    """Make the tables in a version folder the current ones, all at once."""
    warehouse, name = version.split(f"/{VERSIONS}/")
    last = max((int(c.split("-")[0]) for c in folders.names(spark, f"{warehouse}/{COMMITS}")), default=0)
    folders.create_marker(spark, f"{warehouse}/{COMMITS}/{last + 1:012d}-{name}")


def current_version(spark: SparkSession, warehouse: str) -> str:
    """The folder of the tables committed last; raises if there are none."""
    commits = folders.names(spark, f"{warehouse.rstrip('/')}/{COMMITS}")
    if not commits:
        raise FileNotFoundError(f"no load into {warehouse} has been completed")
    return f"{warehouse.rstrip('/')}/{VERSIONS}/{max(commits).split('-')[1]}"


def write_table(df: DataFrame, spec: TableSpec, version: str) -> DataFrame:
    """Write one table of a version under its declared schema, and return it as stored."""
    spec.conform(df).write.parquet(f"{version}/{spec.name}")
    return df.sparkSession.read.parquet(f"{version}/{spec.name}")


def read_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """One current table. Read several with :func:`stored_tables`, so that all come from one load."""
    return spark.read.parquet(f"{current_version(spark, warehouse)}/{name}")


def stored_tables(spark: SparkSession, warehouse: str, specs: list[TableSpec]) -> dict[str, DataFrame]:
    """The current tables, all of the same load."""
    version = current_version(spark, warehouse)
    return {s.name: spark.read.parquet(f"{version}/{s.name}") for s in specs}


def write_in_order(tables: dict[str, DataFrame], version: str, specs: list[TableSpec]) -> dict[str, DataFrame]:
    """Write all tables of a version, parents first, with timestamps as text; returns them as stored."""
    return {s.name: write_table(timestamps_to_text(tables[s.name]), s, version) for s in specs}


def load_in_order(
    spark: SparkSession, tables: dict[str, DataFrame], warehouse: str, specs: list[TableSpec] = STAR_SPECS
) -> DataFrame:
    """Write the tables one job at a time, parents first; (table_name, load_position, rows).

    Every timestamp column is stored as ``yyyy-MM-dd HH:mm:ss`` text, and the
    row counts come from reading each table back.
    """
    version = new_version(warehouse)
    stored = write_in_order(tables, version, specs)
    commit(spark, version)
    positions = F.create_map(*[F.lit(x) for i, s in enumerate(specs, start=1) for x in (s.name, i)])
    return checks.row_counts(stored).select("table_name", positions[F.col("table_name")].cast("long").alias("load_position"), "rows")


def full_refresh(
    spark: SparkSession, tables: dict[str, DataFrame], warehouse: str, specs: list[TableSpec] = STAR_SPECS
) -> DataFrame:
    """Replace the stored tables with ``tables``; (table_name, rows) read back."""
    return load_in_order(spark, tables, warehouse, specs).select("table_name", "rows")


def load_star_schema(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    warehouse: str,
    specs: list[TableSpec] = STAR_SPECS,
    reports: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Validate, write parents first, make current, read back: (table_name, rows) plus orphan_rows.

    Any violation raises before the first write, leaving earlier tables as they
    were. ``reports`` are small tables, such as the cleaning audit, that are stored with the
    load. The fact is persisted (memory, spilling to disk) while it is checked and
    written, so it is computed once rather than once for the checks and again for the
    write; a partition lost with an executor is recomputed from its lineage.
    """
    built_specs = [s if s is not specs[-1] else _with_ts(s, "timestamp_ntz") for s in specs]
    fact = specs[-1].name
    held = tables | {fact: tables[fact].persist(StorageLevel.MEMORY_AND_DISK)}
    version = new_version(warehouse)
    try:
        assert_valid(held, built_specs)
        stored = write_in_order(held, version, specs)
    finally:
        held[fact].unpersist()
    for name, report in (reports or {}).items():
        report.write.parquet(f"{version}/{name}")
    commit(spark, version)
    # The stored fact is read back once, for its rows and its orphans.
    counts = F.create_map(F.lit(fact), F.col("rows"), F.lit("orphan_rows"), F.col("n"))
    of_fact = count_orphan_rows(stored, specs, total="rows").select(F.explode(counts).alias("table_name", "rows"))
    return checks.row_counts({s.name: stored[s.name] for s in specs[:-1]}).unionByName(of_fact)


def _with_ts(spec: TableSpec, ts_type: str) -> TableSpec:
    cols = tuple((c, ts_type if c.endswith("_ts") else t) for c, t in spec.columns)
    return TableSpec(spec.name, cols, spec.primary_key, spec.unique, spec.foreign_keys)
