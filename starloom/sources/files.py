"""Snapshots as files: land raw trips as CSV and read the newest complete snapshot back.

Writing uses Spark's CSV writer, one part file per task with a header line each,
and the output committer writes the ``_SUCCESS`` marker after all data files. The
folder is named by the UTC second; an existing folder makes the job fail before
anything is written, so raw data is never overwritten. Reading picks the
complete folder whose name sorts last, with the file system listing obtained
through Hadoop, and parses the fields with the same null tokens and strict types
as the line reader.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.parsing import null_token, number_value, timestamp_value, whole_value
from starloom.sources import folders
from starloom.sources.landing import NoCompleteSnapshotError
from starloom.plans.trips import (
    DOUBLE_COLUMNS,
    INTEGER_COLUMNS,
    TEXT_COLUMNS,
    TIMESTAMP_COLUMNS,
)

SNAPSHOT_PREFIX = "trips_raw_"
SNAPSHOT_NAME = re.compile(r"^trips_raw_\d{8}T\d{6}Z\.csv$")
MARKER = "_SUCCESS"
# Options that keep every value through a write and a read: doubled quotes,
# untrimmed text, full microseconds, and NULL as an empty field.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "nullValue": "",
}


class SnapshotExistsError(FileExistsError):
    """A snapshot folder with this name already exists."""


def snapshot_name(now: dt.datetime) -> str:
    """``trips_raw_<yyyyMMddTHHmmssZ>.csv`` for a UTC time (naive times are taken as UTC)."""
    if now.tzinfo is not None:
        now = now.astimezone(dt.timezone.utc)
    return f"{SNAPSHOT_PREFIX}{now.strftime('%Y%m%dT%H%M%SZ')}.csv"


FILE_ROWS = 1_000_000
# Bits of a generated row order that hold the place in a file; the file's rank fills those above.
PLACE_BITS = 33


def land_snapshot(df: DataFrame, root: str, now: dt.datetime | None = None) -> str:
    """Write ``df`` as a new CSV snapshot under ``root``; returns the snapshot path.

    Columns keep their order; each part file starts with a header. Older
    snapshots are left untouched and an existing name raises
    :class:`SnapshotExistsError`.
    """
    now = now or dt.datetime.now(dt.timezone.utc)
    path = f"{root.rstrip('/')}/{snapshot_name(now)}"
    if folders.exists(df.sparkSession, path):
        raise SnapshotExistsError(f"snapshot {path} already exists")
    # A file with line breaks in its text is read by one task, so files stay bounded.
    df.write.mode("errorifexists").options(**CSV_OPTIONS, maxRecordsPerFile=FILE_ROWS).csv(path)
    return path


def complete_snapshot_names(spark: SparkSession, root: str) -> list[str]:
    """Names of snapshot folders under ``root`` that hold a completion marker."""
    fs, jpath = folders.file_system(spark, root)
    if not fs.exists(jpath):
        return []
    names = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if SNAPSHOT_NAME.match(name):
            if status.isDirectory():
                marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), MARKER)
                if fs.exists(marker):
                    names.append(name)
            else:
                names.append(name)
    return names


def latest_snapshot_path(spark: SparkSession, root: str) -> str:
    """Path of the complete snapshot whose name sorts last; raises when there is none."""
    names = complete_snapshot_names(spark, root)
    if not names:
        raise NoCompleteSnapshotError(f"no complete snapshot in landing folder {root}")
    return f"{root.rstrip('/')}/{max(names)}"


def _strict(text, value, name: str, kind: str):
    """``value``, or an error when there is text that gave none.

    The text is parsed once; it is looked at again only where no value came out.
    """
    message = F.concat(F.lit(f"{name} is not a {kind}: "), text)
    return F.coalesce(value, F.when(text.isNotNull(), F.raise_error(message)))


def read_csv_snapshot(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Typed trips of one CSV snapshot; raises on a malformed field.

    Every field is read as text first, so the missing-value tokens can be
    turned into NULL before the strict casts run; a value that does not cast
    fails the job. A ``row_ord`` column, when present, is read as the row order; without
    one, rows are ordered by file name and their place in the file.
    """
    raw = (
        spark.read.options(**CSV_OPTIONS)
        .option("mode", "FAILFAST")
        .option("multiLine", str(multi_line).lower())
        .option("inferSchema", "false")
        .csv(path)
    )
    cols = []
    for name in raw.columns:
        text = null_token(F.col(name))
        if name in TIMESTAMP_COLUMNS:
            cols.append(_strict(text, timestamp_value(text), name, "timestamp").cast("timestamp_ntz").alias(name))
        elif name in INTEGER_COLUMNS or name == "row_ord":
            cols.append(_strict(text, whole_value(text), name, "whole number").cast("long").alias(name))
        elif name in DOUBLE_COLUMNS:
            cols.append(_strict(text, number_value(text), name, "number").cast("double").alias(name))
        elif name in TEXT_COLUMNS:
            cols.append(text.alias(name))
        else:
            cols.append(F.col(name))
    if "row_ord" in raw.columns:
        return raw.select(*cols)
    if not multi_line:
        raise ValueError("a snapshot without row_ord must be read as whole files, with multi_line")
    # Whole files are read in order, so the running id keeps each row's place in its file.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    names = sorted(f.rsplit("/", 1)[-1] for f in raw.inputFiles())
    ranks = spark.createDataFrame(list(enumerate(names)), "_rank long, _file string")
    rows = raw.select(*cols, place.alias("_place"), F.col("_metadata.file_name").alias("_file"))
    return rows.join(F.broadcast(ranks), "_file").select(
        (F.shiftleft("_rank", PLACE_BITS) + F.col("_place")).alias("row_ord"), *[F.col(c) for c in raw.columns]
    )
