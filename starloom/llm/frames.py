"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_ROWS = 100_000
"""A side is broadcast only after it was counted at or below this many narrow rows."""


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, from ``spark.checkpoint.dir``.

    A local session without one gets a temporary folder; a cluster must name one.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
        folder = tempfile.mkdtemp(prefix="starloom-shared-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, what: str) -> str:
    """A fresh path below the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{what}-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, where it survives lost executors."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


BATCH_BYTES = 8 << 20
"""Rows of about this many bytes are sent to a Python worker at once by ``small_batches``."""


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Bound the bytes that jobs started in this block send to Python workers at once; the session's setting comes back."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def join_small(df: DataFrame, side: DataFrame, on: list[str], how: str) -> DataFrame:
    """Join with a side that is usually tiny: broadcast if it was counted as such, else shuffled."""
    small = len(side.limit(BROADCAST_ROWS + 1).select(on[0]).take(BROADCAST_ROWS + 1)) <= BROADCAST_ROWS
    return df.join(F.broadcast(side) if small else side, on, how)


def text_key(text: Column) -> list[Column]:
    """Two 64-bit hashes that together identify a text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return [F.xxhash64(text).alias("key_a"), F.xxhash64(F.lit(1), text).alias("key_b")]


KEYS = ["key_a", "key_b"]


def utf8(text: Column) -> Column:
    """The bytes of a text; a null text counts as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")
