"""Lookups against small tables, broadcast only behind a checked size.

A dimension is usually tiny, but nothing in the data proves it. Each helper
counts the small side first (one cheap job over a small table) and broadcasts it
only when the count is under a bound; a larger side falls back to a shuffle join
that adaptive execution can still re-plan or split when a key is skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows up to which a lookup side is broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000


class DuplicateKeyError(ValueError):
    """A lookup table holds one natural key more than once."""


def maybe_broadcast(small: DataFrame, rows: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``small`` with a broadcast hint when its known row count is at most ``max_rows``."""
    return F.broadcast(small) if rows <= max_rows else small


def key_profile(dim: DataFrame, key: str) -> tuple[int, int]:
    """(rows, distinct keys) of a lookup table, a NULL key counting as one value."""
    k = F.col(key)
    row = dim.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(k).alias("d"),
        F.max(k.isNull().cast("int")).alias("has_null"),
    ).first()
    n = int(row["n"] or 0)
    distinct = int(row["d"] or 0) + int(row["has_null"] or 0)
    return n, distinct


def checked_lookup_side(dim: DataFrame, key: str, what: str = "lookup table") -> DataFrame:
    """``dim`` ready to join on ``key``: raises on a repeated key, broadcast when small.

    A lookup must never multiply rows, so a dimension that repeats a natural key
    (NULL included, since lookups match NULL to NULL) is refused.
    """
    n, distinct = key_profile(dim, key)
    if distinct != n:
        raise DuplicateKeyError(
            f"{what} holds {n - distinct} repeated value(s) of {key}; a lookup would multiply rows"
        )
    return maybe_broadcast(dim, n)


def lookup(
    df: DataFrame,
    dim: DataFrame,
    natural_key: str,
    id_name: str,
    on: str | None = None,
    out: str | None = None,
    what: str = "lookup table",
    checked: bool = False,
) -> DataFrame:
    """Add the surrogate key of ``dim`` matching ``df[on]`` exactly, NULL matching NULL.

    ``dim`` holds ``natural_key`` and ``id_name``. No match gives NULL and the row
    count never changes. ``out`` names the added column (default ``id_name``).
    ``checked=True`` says ``dim`` already came from :func:`checked_lookup_side`,
    so a table looked up for several roles is profiled once.
    """
    on = on or natural_key
    out = out or id_name
    pair = dim.select(natural_key, id_name)
    side = pair if checked else checked_lookup_side(pair, natural_key, what)
    right = side.select(F.col(natural_key).alias("_lk_key"), F.col(id_name).alias(out))
    cond: Column = df[on].eqNullSafe(right["_lk_key"])
    return df.join(right, cond, "left").drop("_lk_key")
