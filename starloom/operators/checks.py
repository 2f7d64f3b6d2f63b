"""Set-based integrity checks that count violations instead of relying on storage.

Parquet tables enforce neither keys nor NOT NULL, so each declared constraint is
a job that counts the rows breaking it. Every check returns a DataFrame of
counts, computed with partial aggregation so a repeated or hot key is combined
before any shuffle; a lookup side is broadcast only behind a size check.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from starloom.operators.joins import maybe_broadcast
from starloom.operators.local import settled


def _missing(df: DataFrame, column: str, nan_as_null: bool = True) -> Column:
    c = F.col(column)
    if nan_as_null and isinstance(df.schema[column].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _long(c: Column) -> Column:
    return F.coalesce(c.cast("long"), F.lit(0).cast("long"))


def _rows(entries: Sequence[tuple[str, ...]], names: Sequence[str], row: DataFrame) -> DataFrame:
    """Unpivot one aggregate row into one row per entry; the last field is the count column."""
    return row.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        *[F.lit(v).alias(n) for v, n in zip(entry[:-1], names[:-1])],
                        _long(F.col(entry[-1])).alias(names[-1]),
                    )
                    for entry in entries
                ]
            )
        )
    )


def not_null_violations(
    df: DataFrame, table_name: str, columns: Sequence[str], nan_as_null: bool = True
) -> DataFrame:
    """(table_name, column_name, violations) for each column; NaN counts in doubles."""
    aggs = [F.count_if(_missing(df, c, nan_as_null)).alias(f"_nn{i}") for i, c in enumerate(columns)]
    row = df.agg(*aggs)
    entries = [(table_name, c, f"_nn{i}") for i, c in enumerate(columns)]
    return _rows(entries, ["table_name", "column_name", "violations"], row)


def primary_key_violations(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Rows a primary key rejects: NULL keys plus repeats of non-null keys."""
    k = F.col(key)
    row = df.agg(
        (F.count_if(k.isNull()) + F.count(k) - F.count_distinct(k)).alias("_pk")
    )
    return _rows([(table_name, key, "_pk")], ["table_name", "column_name", "violations"], row)


def unique_violations(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Repeats of non-null values of ``column``, compared exactly; NULLs are not counted."""
    c = F.col(column)
    row = df.agg((F.count(c) - F.count_distinct(c)).alias("_uq"))
    return _rows([(table_name, column, "_uq")], ["table_name", "column_name", "violations"], row)


@dataclass(frozen=True)
class ForeignKey:
    """``column`` of a child table references ``parent_key`` of ``parent_name``."""

    column: str
    parent_name: str
    parent_key: str


def _parent_keys(parent: DataFrame, key: str, flag: str) -> DataFrame:
    """Distinct non-null parent keys with a marker column, broadcast when small."""
    keys = parent.select(F.col(key).alias(f"{flag}_key")).where(F.col(f"{flag}_key").isNotNull()).distinct()
    keys = keys.withColumn(flag, F.lit(True))
    n = keys.count()
    return maybe_broadcast(keys, n)


def flag_parents(child: DataFrame, fks: Sequence[ForeignKey], parents: dict[str, DataFrame]) -> DataFrame:
    """``child`` with one boolean ``_has_parent_<i>`` per foreign key (NULL when none).

    Parent keys are de-duplicated before the join, so a key stored twice in a
    parent never multiplies child rows. All keys are checked in a single pass
    over the child when the parents are small enough to broadcast.
    """
    out = child
    for i, fk in enumerate(fks):
        flag = f"_has_parent_{i}"
        keys = _parent_keys(parents[fk.parent_name], fk.parent_key, flag)
        out = out.join(keys, out[fk.column] == keys[f"{flag}_key"], "left").drop(f"{flag}_key")
    return out


def foreign_key_violations(
    child: DataFrame, table_name: str, fks: Sequence[ForeignKey], parents: dict[str, DataFrame]
) -> DataFrame:
    """(table_name, column_name, violations, parent): non-null keys with no parent row."""
    flagged = flag_parents(child.select(*[fk.column for fk in fks]), fks, parents)
    aggs = [
        F.count_if(F.col(fk.column).isNotNull() & F.col(f"_has_parent_{i}").isNull()).alias(f"_fk{i}")
        for i, fk in enumerate(fks)
    ]
    row = flagged.agg(*aggs)
    return row.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(table_name).alias("table_name"),
                        F.lit(fk.column).alias("column_name"),
                        _long(F.col(f"_fk{i}")).alias("violations"),
                        F.lit(fk.parent_name).alias("parent"),
                    )
                    for i, fk in enumerate(fks)
                ]
            )
        )
    )


def orphan_rows(
    child: DataFrame, fks: Sequence[ForeignKey], parents: dict[str, DataFrame], total: str | None = None
) -> DataFrame:
    """Child rows, each at most once, where any listed key matches no parent (NULL counts).

    One row ``n``. ``total`` names a second column with the number of all child rows, counted in the same scan.
    """
    flagged = flag_parents(child.select(*[fk.column for fk in fks]), fks, parents)
    broken = F.lit(False)
    for i in range(len(fks)):
        broken = broken | F.col(f"_has_parent_{i}").isNull()
    totals = [] if total is None else [F.count(F.lit(1)).alias(total)]
    return flagged.agg(F.count_if(broken).cast("long").alias("n"), *totals)


def orphan_key_values(
    child: DataFrame, fks: Sequence[ForeignKey], parents: dict[str, DataFrame]
) -> DataFrame:
    """(column_name, key_value, rows) for every non-null key value with no parent row.

    Rows are counted per key value first, so a hot key is combined before any shuffle.
    """
    parts = []
    for fk in fks:
        keys = _parent_keys(parents[fk.parent_name], fk.parent_key, "_p")
        values = child.select(F.col(fk.column).alias("key_value")).where(F.col("key_value").isNotNull())
        counts = values.groupBy("key_value").agg(F.count(F.lit(1)).alias("rows"))
        orphans = counts.join(keys, counts["key_value"] == keys["_p_key"], "left_anti")
        parts.append(orphans.select(F.lit(fk.column).alias("column_name"), F.col("key_value").cast("long"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repeated_keys(df: DataFrame, key: str, columns: Sequence[str] | None = None) -> DataFrame:
    """(key, copies, versions) for each non-null key found in two or more rows.

    ``versions`` counts distinct rows among the copies over ``columns`` (default:
    all), NULL equal to NULL and NaN equal to NaN. Copies are counted per key
    first, a partial aggregate that shuffles one narrow row per key and map
    task. Only the rows of repeated keys, found by a semi-join that is broadcast
    when their count is small, are then shuffled whole to count versions; a key
    with very many identical copies is combined map-side in that step too.
    """
    k = F.col(key)
    rest = [c for c in (columns or df.columns) if c != key]
    per_key = (
        df.where(k.isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).cast("long").alias("copies"))
        .where(F.col("copies") > 1)
    )
    per_key = settled(per_key)
    repeated = maybe_broadcast(per_key.select(key), per_key.count())
    versions = (
        df.join(repeated, key, "left_semi")
        .groupBy(key, *rest)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .groupBy(key)
        .agg(F.count(F.lit(1)).cast("long").alias("versions"))
    )
    return per_key.join(versions, key).select(key, "copies", "versions")


@dataclass(frozen=True)
class Check:
    """One constraint of one table: ``kind`` is not_null, primary_key, unique, foreign_key or orphan_rows.

    The last two name the ``parent`` table whose keys must hold the values of ``columns``.
    """

    table: str
    kind: str
    columns: tuple[str, ...]
    parent: ForeignKey | None = None


def count_violations(tables: dict[str, DataFrame], declared: Sequence[Check]) -> DataFrame:
    """(table_name, check_name, column_name, violations) of all checks, reading each table once.

    Every row yields its key under each check, and a missing value only where a check forbids it. One hash
    aggregate counts equal keys of all checks together, combining them where the rows lie. Whether a key
    repeats is then seen from its count, and whether it has a parent from a join with the parents' keys, so no
    constraint needs a scan or a distinct count of its own.
    """
    nothing = F.lit(None)

    def entry(number: int, df: DataFrame, check: Check) -> Column:
        ids = [nothing, nothing]
        text = nothing
        if check.kind == "unique":
            text = F.col(check.columns[0]).cast("string")
        elif check.kind != "not_null":
            ids = [*[F.col(c) for c in check.columns], nothing][:2]
        fields = [F.lit(number).alias("check"), *[i.cast("long").alias(n) for i, n in zip(ids, ("a", "b"))], text.cast("string").alias("text")]
        found = F.struct(*fields)
        return F.when(_missing(df, check.columns[0]), found) if check.kind == "not_null" else found

    entries, parents = [], []
    for name in dict.fromkeys(c.table for c in declared):
        own = [entry(i, tables[name], c) for i, c in enumerate(declared) if c.table == name]
        entries.append(tables[name].select(F.inline(F.array_compact(F.array(*own)))))
    for i, check in enumerate(declared):
        if check.parent is not None:
            key = F.col(check.parent.parent_key).cast("long").alias("_id")
            parents.append(tables[check.parent.parent_name].select(F.lit(i).alias("_check"), key).where("_id IS NOT NULL"))
    counts = entries[0]
    for more in entries[1:]:
        counts = counts.unionByName(more)
    counts = counts.groupBy("check", "a", "b", "text").agg(F.count(F.lit(1)).alias("n"))
    for flag, column in (("_a", "a"), ("_b", "b")):
        counts = counts.withColumn(flag, F.lit(False)) if not parents else _with_parents(counts, parents, flag, column)

    n, check = F.col("n"), F.col("check")
    numbers = {kind: [i for i, c in enumerate(declared) if c.kind == kind] for kind in ("not_null", "primary_key", "unique", "foreign_key")}
    violations = (
        F.when(check.isin(numbers["not_null"]), n)
        .when(check.isin(numbers["primary_key"]), F.when(F.col("a").isNull(), n).otherwise(n - 1))
        .when(check.isin(numbers["unique"]), F.when(F.col("text").isNull(), 0).otherwise(n - 1))
        .when(check.isin(numbers["foreign_key"]), F.when(F.col("a").isNull() | F.col("_a"), 0).otherwise(n))
        .otherwise(F.when(F.col("_a") & F.col("_b"), 0).otherwise(n))
    )
    totals = counts.agg(*[F.sum(F.when(check == i, violations)).alias(f"_{i}") for i in range(len(declared))])
    rows = [(c.table, c.kind, ",".join(c.columns), f"_{i}") for i, c in enumerate(declared)]
    return _rows(rows, ["table_name", "check_name", "column_name", "violations"], totals)


def _with_parents(counts: DataFrame, parents: list[DataFrame], flag: str, column: str) -> DataFrame:
    """``counts`` with whether a check's parent table holds the key in ``column``."""
    keys = parents[0]
    for more in parents[1:]:
        keys = keys.unionByName(more)
    keys = settled(keys.distinct()).withColumn(flag, F.lit(True))
    joined = counts.join(keys, (F.col("check") == F.col("_check")) & (F.col(column) == F.col("_id")), "left")
    return joined.drop("_check", "_id").withColumn(flag, F.coalesce(flag, F.lit(False)))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows) for each table, 0 for an empty one."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows, n_columns, column_names) for each table, in the given order."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
            F.lit(name).alias("table_name"),
            "rows",
            F.lit(len(df.columns)).cast("long").alias("n_columns"),
            F.array(*[F.lit(c) for c in df.columns]).cast("array<string>").alias("column_names"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
