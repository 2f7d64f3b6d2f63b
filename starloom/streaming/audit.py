"""The cleaning audit kept current over a stream of raw trips.

Each row is labelled from its own values alone, so the audit is a global aggregate of
per-row flags: a streaming aggregation whose state is a handful of counters.
Progress and state live in the checkpoint folder, so a query stopped and
restarted from it counts no row twice and misses none. Every micro-batch
appends its complete counters row, tagged with the batch id, to the output
folder; the newest batch's row is the audit so far and equals the batch audit
over the same rows, whatever the batch boundaries or order. Nothing is ever
deleted, and a batch that is run again after a failure only appends an
identical copy of its row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import cleaning
from starloom.plans import trips
from starloom.plans.trips import IMPUTED_COLUMNS, TRIP_SCHEMA

BATCH_COLUMN = "batch_id"


def audit_counters(stream: DataFrame, speed_limit: float = trips.SPEED_LIMIT_MPH) -> DataFrame:
    """One streaming aggregate row of the counters behind the six audit steps."""
    rules = trips.removal_rules(speed_limit)
    labelled = cleaning.label_rows(trips.with_measures(stream), rules)
    return cleaning.audit_counters(labelled, rules, IMPUTED_COLUMNS)


def counters_to_audit(counters: DataFrame, speed_limit: float = trips.SPEED_LIMIT_MPH) -> DataFrame:
    """The six (step, rule, unit, n) rows from a counters row."""
    return cleaning.counters_to_audit(counters, trips.removal_rules(speed_limit))


def run_stream_audit(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    speed_limit: float = trips.SPEED_LIMIT_MPH,
    file_glob: str | None = None,
) -> DataFrame:
    """Process every Parquet file now in folder ``source`` that the checkpoint has not seen.

    ``file_glob`` keeps only matching file names. Runs until caught up, then
    stops; calling it again with the same ``checkpoint`` after more files
    arrived resumes from the saved offsets and state. Returns the audit as last
    written to ``output``.
    """
    reader = spark.readStream.schema(TRIP_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    counters = audit_counters(reader.parquet(source), speed_limit)

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")).write.mode("append").parquet(output)

    query = (
        counters.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(append)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return counters_to_audit(newest_counters(spark.read.parquet(output)), speed_limit)


def newest_counters(written: DataFrame) -> DataFrame:
    """The counters row of the newest batch; copies from a repeated batch collapse."""
    newest = written.agg(F.max(BATCH_COLUMN).alias("_newest"))
    return (
        written.join(F.broadcast(newest), F.col(BATCH_COLUMN) == F.col("_newest"))
        .drop("_newest", BATCH_COLUMN)
        .distinct()
    )
