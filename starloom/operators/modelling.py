"""Dimensional modelling operators: roles, de-duplication and simple dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.keys import dimension_keys


def project_role(
    df: DataFrame,
    columns: dict[str, str],
    keep: Sequence[str] = ("row_ord",),
) -> DataFrame:
    """Rename one role's columns to common names, e.g. ``{"dropoff_zone": "zone"}``.

    Values are unchanged and NULLs are kept; ``keep`` columns ride along.
    """
    return df.select(*keep, *[F.col(src).alias(dst) for src, dst in columns.items()])


def union_roles(
    df: DataFrame,
    roles: Sequence[dict[str, str]],
    keep: Sequence[str] = ("row_ord",),
    role_col: str = "role",
) -> DataFrame:
    """Stack several roles of each row under common names, role 0, 1, ... in order.

    This is a union all written as one generator over a single scan: every input
    row yields one output row per role, with no de-duplication.
    """
    targets = list(roles[0].values())
    structs = [
        F.struct(
            F.lit(i).cast("long").alias(role_col),
            *[F.col(src).alias(dst) for src, dst in mapping.items()],
        )
        for i, mapping in enumerate(roles)
    ]
    return df.select(*keep, F.inline(F.array(*structs))).select(*keep, role_col, *targets)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of ``column``; NULL, when present, is one value."""
    return df.select(column).distinct()


def dedupe_keep_first(
    df: DataFrame,
    key: str,
    values: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """One row per ``key``, taking ``values`` from the key's first row in ``order``.

    The order columns must not be NULL and must be unique within a key. Two
    aggregates do the work. The first groups by the key, the values and all but
    the last order column, keeping the smallest last order column: a hash
    aggregate of one primitive minimum, combined map-side, so a key holding a
    large share of the rows never reaches one task and no row is sorted. The
    second picks, per key, the group whose order is smallest; it runs over one
    row per distinct (key, values, leading order) combination, which is small
    when the values are few per key, as in a dimension. The result does not
    depend on partitioning.
    """
    *leading, last = order
    grouped = df.groupBy(key, *values, *leading).agg(F.min(last).alias(last))
    ordering = F.struct(*[F.col(c) for c in order])
    picked = F.min_by(F.struct(*[F.col(v) for v in values]), ordering).alias("_first")
    return grouped.groupBy(key).agg(picked).select(key, *[F.col(f"_first.{v}").alias(v) for v in values])


def build_simple_dim(df: DataFrame, column: str, id_name: str) -> DataFrame:
    """A one-column dimension: distinct values keyed 1..N in code-point order, NULL last."""
    return dimension_keys(distinct_values(df, column), column, id_name)
