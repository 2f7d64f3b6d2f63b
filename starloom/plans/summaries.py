"""Small daily summaries of clean trips that answer for any period without reading the trips again.

A summary holds sketches that merge: summaries of single days give the same answer for a week, a month or
a year, in whatever order they are merged. New days are added by storing their summaries beside the old ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.measures import nan_to_null
from starloom.plans import jobs, trips

QUANTILE_SIZE = 1024
"""Size of the quantile sketch. Ranks are off by about 0.003, however many trips and merges there are."""
ROUTE_SIZE = 14
"""Base-2 logarithm of the number of counters for distinct routes; counts are off by about 0.8 percent."""
PERIODS = {"median_total": 0.5, "p95_total": 0.95}


def summarise_days(clean: DataFrame) -> DataFrame:
    """(day, color, trips, totals, routes): a row for each wall-clock pickup date and color.

    ``totals`` sketches the distribution of ``total`` without missing and NaN values, ``routes`` the distinct pairs of
    zones. Trips are sketched where they lie, so a busy day only sends its sketches. Trips without a pickup time belong to no day.
    """
    return clean.where("pickup IS NOT NULL").groupBy(F.to_date("pickup").alias("day"), "color").agg(
        F.count("*").alias("trips"),
        F.kll_sketch_agg_double(nan_to_null("total"), F.lit(QUANTILE_SIZE)).alias("totals"),
        F.hll_sketch_agg(F.xxhash64("pickup_zone", "dropoff_zone"), F.lit(ROUTE_SIZE)).alias("routes"),
    )


def summarise_periods(days: DataFrame, period: Column) -> DataFrame:
    """(color, <period>, trips, median_total, p95_total, routes) from daily summaries alone; ``period`` is named and computed from ``day``."""
    merged = days.groupBy("color", period).agg(
        F.sum("trips").alias("trips"), F.kll_merge_agg_double("totals").alias("totals"), F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("routes")
    )
    known = F.kll_sketch_get_n_double("totals") > 0
    quantiles = {name: F.when(known, F.kll_sketch_get_quantile_double("totals", F.lit(q))) for name, q in PERIODS.items()}
    return merged.withColumns(quantiles).select(*[c for c in merged.columns if c not in ("totals", "routes")], *PERIODS, "routes")


def daily_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Store a summary for each day and color, and answer calendar weeks from the stored summaries."""
    folder = jobs.shared_folder(spark, "daily-summaries")
    summarise_days(trips.clean_trips(jobs.raw_trips(spark, root)).rows).write.parquet(folder)
    return summarise_periods(spark.read.parquet(folder), F.trunc("day", "week").alias("week_start"))
