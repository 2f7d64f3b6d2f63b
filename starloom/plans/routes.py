"""The fastest way between any two zones, over other zones where that is quicker or the only way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans import jobs, reports, trips

PAIR = ["from_zone", "to_zone"]


def direct_legs(clean: DataFrame) -> DataFrame:
    """(from_zone, to_zone, minutes): the median time of direct trips between two different known zones."""
    known = clean.where((F.col("pickup_zone") != F.col("dropoff_zone")) & (F.col("pickup_zone") != trips.UNKNOWN) & (F.col("dropoff_zone") != trips.UNKNOWN))
    times = reports.travel_times(known).where("median_min IS NOT NULL")
    return times.select(F.col("pickup_zone").alias("from_zone"), F.col("dropoff_zone").alias("to_zone"), F.col("median_min").alias("minutes"))


def chain_legs(legs: DataFrame, folder: str) -> DataFrame:
    """(from_zone, to_zone, minutes, direct_min, route): the fastest chain of ``legs`` from each zone to each other one it reaches.

    Each step lengthens the routes that the last step found or improved by one leg, until none gets faster. Only legs that no
    chain beats are used, since no other can be part of a fastest route. Every step is stored in ``folder``, a new folder
    that all executors share, and the size of a step depends on the number of zones, not of trips.
    """
    spark = legs.sparkSession
    legs.select(*PAIR, "minutes", F.col("minutes").alias("direct_min"), F.array(*PAIR).alias("route"), F.lit(0).alias("step")).write.parquet(f"{folder}/0")
    step, best = 0, spark.read.parquet(f"{folder}/0")
    while not best.where(F.col("step") == step).isEmpty():
        new = best.where(F.col("step") == step).select("from_zone", F.col("to_zone").alias("via"), "minutes", "route")
        leg = best.where(F.size("route") == 2).select(F.col("from_zone").alias("via"), "to_zone", F.col("minutes").alias("more"))
        longer = new.join(leg, "via").where("from_zone != to_zone").select(*PAIR, (F.col("minutes") + F.col("more")).alias("minutes"), "route")
        known = best.select(*PAIR, F.col("minutes").alias("known"))
        faster = longer.join(known, PAIR, "left").where("known IS NULL OR minutes < known").groupBy(*PAIR).agg(F.min(F.struct("minutes", "route")).alias("found"))
        step += 1
        found = F.col("found").isNotNull()
        best.join(faster, PAIR, "full").select(
            *PAIR, F.when(found, F.col("found.minutes")).otherwise(F.col("minutes")).alias("minutes"), "direct_min",
            F.when(found, F.array_append("found.route", F.col("to_zone"))).otherwise(F.col("route")).alias("route"),
            F.when(found, F.lit(step)).otherwise(F.col("step")).alias("step"),
        ).write.parquet(f"{folder}/{step}")
        best = spark.read.parquet(f"{folder}/{step}")
    return best.select(*PAIR, "minutes", "direct_min", "route")


def fastest_routes(spark: SparkSession, root: str) -> DataFrame:
    """The shortest travel time between any two zones, also those without direct trips, and the zones it leads over."""
    return chain_legs(direct_legs(trips.clean_trips(jobs.raw_trips(spark, root)).rows), jobs.shared_folder(spark, "fastest-routes"))
