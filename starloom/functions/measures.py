"""Trip measures as built-in column expressions.

All of them stay inside whole-stage code generation and are independent of the
session time zone: timestamps are ``timestamp_ntz`` wall-clock values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """A double with NaN turned into NULL, so that rules treat both as missing."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def duration_minutes(pickup: Column | str, dropoff: Column | str) -> Column:
    """Signed, fractional minutes from pickup to drop-off on wall-clock time.

    The difference of two times without a zone is an interval, so the session's time
    zone and its clock changes have no part in it. Seconds are divided by 60 in doubles.
    """
    elapsed = (_col(dropoff) - _col(pickup)).cast("interval second")
    return elapsed.cast("decimal(24,6)").cast("double") / F.lit(60.0)


def speed_mph(distance: Column | str, duration_min: Column | str) -> Column:
    """Miles per hour as ``distance / (duration_min / 60)``, in that order.

    The order of the divisions decides trips that are 60 mph on paper, so it is
    kept exactly. A zero duration, a NULL or a NaN gives NULL, never an error.
    """
    return F.try_divide(nan_to_null(distance), _col(duration_min) / F.lit(60.0))


def round_half_even(c: Column | str, places: int = 2) -> Column:
    """Round a double by scaling, rounding half to even, and scaling back.

    ``x * 100`` is rounded with ``rint`` in doubles, so 1.015 gives 1.01 and
    0.125 gives 0.12; Spark's ``round`` and ``bround`` round the decimal value
    instead and give 1.02 for the first.
    """
    scale = F.lit(float(10**places))
    return F.rint(_col(c) * scale) / scale


def timestamp_text(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a wall-clock timestamp, fractions cut off."""
    return F.substring(_col(c).cast("string"), 1, 19)


def timestamps_to_text(df: DataFrame) -> DataFrame:
    """Format every ``timestamp_ntz`` column of ``df`` as storage text."""
    return df.select(
        *[
            timestamp_text(f.name).alias(f.name)
            if isinstance(f.dataType, TimestampNTZType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )
