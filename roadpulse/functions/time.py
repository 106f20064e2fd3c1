"""UTC calendar parts of event times, independent of the session time zone.

Buckets are computed from the microseconds since the epoch, so a job gives
the same days and hours whatever ``spark.sql.session.timeZone`` is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_micros(ts: Column | str, step_micros: int) -> Column:
    """Number of the epoch-aligned bucket of ``step_micros`` holding ``ts``.

    The numerator is made an exact multiple of the step first, so the
    division is exact and the result is a true floor, also before 1970.
    """
    micros = F.unix_micros(_col(ts))
    step = F.lit(step_micros)
    return ((micros - F.pmod(micros, step)) / step).cast("long")


def bucket_start(ts: Column | str, step_micros: int) -> Column:
    """Timestamp of the epoch-aligned bucket start holding ``ts``."""
    return F.timestamp_micros(floor_micros(ts, step_micros) * F.lit(step_micros))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(floor_micros(ts, MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day, 0 to 23."""
    return F.pmod(floor_micros(ts, MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_hour_start(ts: Column | str) -> Column:
    """Timestamp truncated to the UTC hour."""
    return bucket_start(ts, MICROS_PER_HOUR)


def iso_day_of_week(day: Column | str) -> Column:
    """Day of week of a date, 1 = Monday to 7 = Sunday."""
    return (F.weekday(_col(day)) + F.lit(1)).cast("int")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later``, truncated toward zero."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return (
        F.when(diff >= 0, F.floor(diff / F.lit(MICROS_PER_SECOND)))
        .otherwise(F.ceil(diff / F.lit(MICROS_PER_SECOND)))
        .cast("long")
    )


def minutes_between(later: Column | str, earlier: Column | str) -> Column:
    """Minutes from ``earlier`` to ``later`` as a double."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return diff.cast("double") / F.lit(float(MICROS_PER_MINUTE))
