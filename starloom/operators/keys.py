"""Gapless surrogate keys and ordered positions without a single-task sort.

Spark has no row order, and a global ``row_number()`` window moves every row to
one task. Both numbering operators here split the rows into buckets that follow
the order (a monotone function of the order key), count each bucket, turn the
counts into offsets over that small table, and number the rows inside each
bucket. A row's bucket depends on its key alone, so re-running a stage after a
lost executor gives the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import maybe_broadcast
from starloom.operators.local import LOCAL_ROWS, from_arrow, local_table

# Order keys, and so rows at most, of one bucket of sequential ids.
BUCKET_WIDTH = 1 << 18
# Buckets whose counts are summed up together before the running sum.
BLOCK_BUCKETS = 1 << 10
# Where rows without an order key go: behind all others.
LAST_BUCKET = (1 << 63) - 1
# Cut points sampled for string keys; the bucket expression compares against them.
STRING_CUTS = 1023

_BUCKET = "_key_bucket"
_OFFSET = "_key_offset"


def order_bucket(order_col: str, width: int = BUCKET_WIDTH) -> Column:
    """The smallest key of the fixed-width bucket that a row's order key lies in."""
    key = F.col(order_col).cast("long")
    return F.coalesce(key - F.pmod(key, F.lit(width)), F.lit(LAST_BUCKET))


def bucket_counts(df: DataFrame, order_col: str, width: int = BUCKET_WIDTH) -> DataFrame:
    """(bucket, rows) of the buckets that hold any row."""
    return df.groupBy(order_bucket(order_col, width).alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))


def bucket_offsets(counts: DataFrame, width: int = BUCKET_WIDTH) -> DataFrame:
    """(bucket, rows before it), by prefix sums on two levels.

    Blocks of neighbouring buckets are summed first. Only their few totals are run through in
    one task; inside a block, buckets are summed in parallel with other blocks.
    """
    block = F.col("bucket") - F.pmod("bucket", F.lit(width * BLOCK_BUCKETS))
    counts = counts.withColumn("_block", block)
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    totals = counts.groupBy("_block").agg(F.sum("rows").alias("_total"))
    totals = totals.select("_block", F.coalesce(F.sum("_total").over(before.orderBy("_block")), F.lit(0)).alias("_before"))
    inner = F.coalesce(F.sum("rows").over(before.partitionBy("_block").orderBy("bucket")), F.lit(0))
    return counts.withColumn("_inner", inner).join(totals, "_block").select(
        F.col("bucket").alias(_BUCKET), (F.col("_before") + F.col("_inner")).alias(_OFFSET)
    )


def _number_in_buckets(bucketed: DataFrame, offsets: DataFrame, order: list[Column], id_name: str, columns: list[str]) -> DataFrame:
    within = Window.partitionBy(_BUCKET).orderBy(*order)
    return bucketed.join(offsets, _BUCKET).select(
        (F.col(_OFFSET) + F.row_number().over(within)).cast("long").alias(id_name), *[F.col(c) for c in columns]
    )


def sequential_ids(
    df: DataFrame,
    order_col: str,
    id_name: str,
    width: int = BUCKET_WIDTH,
    counts: DataFrame | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Number rows 1..N without gaps in ascending ``order_col`` (integral, unique).

    Rows are cut into buckets of ``width`` order keys. Because keys are unique integers, no bucket
    holds more rows than that, however unevenly the keys lie: keys built from a file's
    rank and a line number leave wide gaps, whose buckets simply do not occur. NULL keys come
    last. ``counts`` are the rows of each bucket if the caller counted them in another pass
    (see :func:`bucket_counts`), which saves a scan here, and ``buckets`` is their number if known,
    so that few offsets are broadcast. Rows are shuffled once.
    """
    offsets = bucket_offsets(counts if counts is not None else bucket_counts(df, order_col, width), width)
    if buckets is not None:
        offsets = maybe_broadcast(offsets, buckets)
    bucketed = df.withColumn(_BUCKET, order_bucket(order_col, width))
    return _number_in_buckets(bucketed, offsets, [F.col(order_col).asc_nulls_last()], id_name, df.columns)


def _split_tree(key: Column, cuts: list, base: int) -> Column:
    """Bucket index of ``key`` among sorted ``cuts``: a balanced comparison tree."""
    if not cuts:
        return F.lit(base)
    mid = len(cuts) // 2
    return F.when(
        key < F.lit(cuts[mid]), _split_tree(key, cuts[:mid], base)
    ).otherwise(_split_tree(key, cuts[mid + 1 :], base + mid + 1))


def dimension_keys(values: DataFrame, key: str, id_name: str, local_rows: int = LOCAL_ROWS) -> DataFrame:
    """Number the rows of a key table 1..N in ascending ``key``, NULL last.

    ``values`` holds one row per natural key (other columns ride along). Strings
    compare by UTF-8 bytes, which is code-point order, so ``Unknown`` precedes
    ``cash``. A key table of at most ``local_rows`` rows is sorted once and kept as
    local data, which its many readers need not compute again. A larger one is cut by
    sampled key bounds into buckets that are numbered in parallel.
    """
    k = F.col(key)
    order = [k.asc_nulls_last()]
    table = local_table(values.orderBy(*order), local_rows)
    if table is not None:
        return from_arrow(values, table, id_name)
    values = values.persist()  # read for the sample, the counts and the result
    fraction = min(1.0, 20.0 * STRING_CUTS / values.count())
    sample = sorted(
        r[0] for r in values.where(k.isNotNull()).select(k).sample(fraction=fraction, seed=17).collect()
    )
    step = max(1, len(sample) // (STRING_CUTS + 1))
    cuts = sorted(set(sample[step::step][:STRING_CUTS]))
    bucket = F.when(k.isNull(), F.lit(len(cuts) + 1)).otherwise(_split_tree(k, cuts, 0)).cast("long")
    bucketed = values.withColumn(_BUCKET, bucket)
    counts = bucketed.groupBy(F.col(_BUCKET).alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))
    return _number_in_buckets(bucketed, F.broadcast(bucket_offsets(counts, 1)), order, id_name, values.columns)


def sort_positions(values: DataFrame, key: str, position: str = "pos") -> DataFrame:
    """Each distinct value with its 1-based position in code-point order, NULL last."""
    return dimension_keys(values.select(key).distinct(), key, position).select(position, key)
