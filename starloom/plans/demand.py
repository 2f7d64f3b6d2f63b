"""How many trips will start in each zone in every hour of the coming week.

Four weeks of hourly counts give every zone an average and a weekly profile. A profile from four weeks is noisy, so
it counts only as far as its weeks agree: what is high in one week and not in the others is no pattern. Zones first
take the profile that all zones share, as far as they follow it, and then their own departure from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.plans import jobs, trips

WEEKS = 4
WEEK_HOURS = 168
FORECAST_START = dt.date(2019, 3, 25)


def share(part: Column, whole: Column, group: list[str]) -> Column:
    """The sum of ``part`` as a share of that of ``whole`` over the rows of a group, kept between 0 and 1; 0 if there is nothing to share."""
    own = Window.partitionBy(*group)
    return F.least(F.greatest(F.coalesce(F.try_divide(F.sum(part).over(own), F.sum(whole).over(own)), F.lit(0.0)), F.lit(0.0)), F.lit(1.0))


def expected(prior: Column, group: list[str]) -> Column:
    """The hourly count expected in an hour of the week: ``prior``, moved towards the mean of ``WEEKS`` weeks.

    Rows hold the weeks' ``total`` and sum of ``squares`` for all hours of the week of a ``group``. Products of departures in
    different weeks estimate how much of the mean departure is a pattern; that share of it is kept.
    """
    off = F.col("total") - WEEKS * prior
    within = F.col("squares") - 2 * prior * F.col("total") + WEEKS * prior * prior
    pattern = share((off * off - within) / (WEEKS * (WEEKS - 1)), off * off / WEEKS**2, group)
    return F.greatest(F.lit(0.0), prior + pattern * off / WEEKS)


def weekly(hourly: DataFrame, *group: str) -> DataFrame:
    """(*group, slot, total, squares, trips): past counts of each hour of the week, and those of the coming week."""
    past = F.when(F.col("hour").between(-WEEKS * WEEK_HOURS, -1), F.col("n")).otherwise(0).cast("double")
    return hourly.groupBy(*group, F.pmod("hour", F.lit(WEEK_HOURS)).alias("slot")).agg(
        F.sum(past).alias("total"), F.sum(past * past).alias("squares"), F.sum(F.when(F.col("hour") >= 0, F.col("n")).otherwise(0)).alias("trips")
    )


def forecast(clean: DataFrame, start: dt.date) -> DataFrame:
    """(pickup_zone, hour, trips, forecast) for the seven days from midnight of ``start``.

    Each zone with trips before ``start`` has a row for each of the 168 hours. ``trips`` is what came; the forecast is learned
    from earlier trips alone. A zone without trips in the four weeks before is expected to have none.
    """
    midnight = F.lit(start.isoformat()).cast("timestamp_ntz")
    seconds = (F.col("pickup") - midnight).cast("interval second").cast("decimal(24,6)")
    hour = F.greatest(F.floor(seconds / 3600), F.lit(-WEEKS * WEEK_HOURS - 1)).cast("int")
    hourly = clean.select("pickup_zone", hour.alias("hour")).where(F.col("hour") < WEEK_HOURS).groupBy("pickup_zone", "hour").agg(F.count("*").alias("n"))
    zones = hourly.where("hour < 0").groupBy("pickup_zone").agg(
        (F.sum(F.when(F.col("hour") >= -WEEKS * WEEK_HOURS, F.col("n")).otherwise(0)) / (WEEKS * WEEK_HOURS)).alias("rate")
    )
    slots = F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))).alias("slot")
    none = {"total": 0.0, "squares": 0.0, "trips": 0}

    # All zones together have one row for each hour of the week.
    common = hourly.where("hour < 0").groupBy("hour").agg(F.sum("n").alias("n"))
    common = clean.sparkSession.range(1).select(slots).join(weekly(common), "slot", "left").fillna(none)
    average = F.sum("total").over(Window.partitionBy()) / (WEEKS * WEEK_HOURS)
    common = common.withColumn("average", average).select("slot", F.coalesce(F.try_divide(expected(F.col("average"), []), F.col("average")), F.lit(1.0)).alias("profile"))

    grid = zones.select("pickup_zone", "rate", slots).join(weekly(hourly, "pickup_zone"), ["pickup_zone", "slot"], "left").fillna(none, list(none))
    tilt = F.col("rate") * (F.col("profile") - 1)
    follows = share((F.col("total") / WEEKS - F.col("rate")) * tilt, tilt * tilt, ["pickup_zone"])
    return grid.join(F.broadcast(common), "slot").withColumn("prior", F.col("rate") + follows * tilt).select(
        "pickup_zone", (midnight + F.make_dt_interval(hours=F.col("slot"))).alias("hour"), "trips", expected(F.col("prior"), ["pickup_zone"]).alias("forecast")
    )


def demand_forecast(spark: SparkSession, root: str, start: dt.date = FORECAST_START) -> DataFrame:
    """Forecast the trips that start in each zone in every hour of the week from ``start``, beside what came."""
    return forecast(trips.clean_trips(jobs.raw_trips(spark, root)).rows, start)
