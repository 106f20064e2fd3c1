"""The point configuration and how the readings cover it.

Readings are aggregated to one row per point (or point and day) before they
meet the configuration, so the joins here combine two small aggregates and
never the readings themselves. Spark's adaptive execution measures both
sides at run time and broadcasts the smaller only when it is under the
broadcast threshold, falling back to a shuffled join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.time import MICROS_PER_MINUTE, floor_micros, utc_date
from roadpulse.plans.readings import with_feature_readings
from roadpulse.workspace import materialize

WINDOWS_PER_DAY = 144


def configured_points(points: DataFrame) -> DataFrame:
    """Distinct configured points after trimming surrounding spaces, with their entry count."""
    return points.groupBy(F.trim("point").alias("point")).agg(F.count(F.lit(1)).alias("entries"))


def _reading_stats(valid: DataFrame) -> DataFrame:
    return valid.groupBy("point").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


def point_coverage(configured: DataFrame, valid: DataFrame) -> DataFrame:
    """Every configured point with its valid readings and first and last time seen."""
    stats = _reading_stats(valid)
    return configured.select("point").join(stats, "point", "left").select(
        "point",
        F.coalesce("readings", F.lit(0)).cast("long").alias("readings"),
        "first_seen",
        "last_seen",
    )


def unknown_points(configured: DataFrame, valid: DataFrame) -> DataFrame:
    """Points that send valid readings but are not configured; exact match after trimming."""
    return _reading_stats(valid).join(configured.select("point"), "point", "left_anti")


def point_day_availability(configured: DataFrame, valid: DataFrame) -> DataFrame:
    """Per configured point and day, the share of the day's 144 windows holding a valid reading.

    Days run from the earliest to the latest valid event day. Only the two
    bounds reach the driver; the point-by-day grid is generated on the
    executors from the configured points.
    """
    window_no = floor_micros("event_time", 10 * MICROS_PER_MINUTE)
    filled = (
        valid.select("point", utc_date("event_time").alias("day"), window_no.alias("w"))
        .distinct()
        .groupBy("point", "day")
        .agg(F.count(F.lit(1)).alias("windows_with_data"))
    )
    filled = materialize(valid.sparkSession, filled, "filled_windows")
    lo, hi = filled.agg(F.min("day"), F.max("day")).first()
    if lo is None:
        grid = configured.select("point", F.lit(None).cast("date").alias("day")).limit(0)
    else:
        days = F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 DAY"))
        grid = configured.select("point", F.explode(days).alias("day"))
    joined = grid.join(filled, ["point", "day"], "left")
    windows = F.coalesce("windows_with_data", F.lit(0)).cast("long")
    return joined.select(
        "point",
        "day",
        windows.alias("windows_with_data"),
        (windows / F.lit(float(WINDOWS_PER_DAY))).alias("availability"),
    )


CONFIGURED_POINTS_SQL = """
SELECT trim(point, ' ') AS point, count(*) AS entries FROM monitored_points GROUP BY 1
"""

POINT_COVERAGE_SQL = with_feature_readings(
    f"""
, cp AS ({CONFIGURED_POINTS_SQL}),
s AS (SELECT point, count(*) AS readings, min(event_time) AS first_seen,
             max(event_time) AS last_seen FROM fr GROUP BY 1)
SELECT cp.point, coalesce(s.readings, 0) AS readings, s.first_seen, s.last_seen
FROM cp LEFT JOIN s ON cp.point = s.point
"""
)

UNKNOWN_POINTS_SQL = with_feature_readings(
    f"""
, cp AS ({CONFIGURED_POINTS_SQL})
SELECT point, count(*) AS readings, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM fr WHERE point NOT IN (SELECT point FROM cp) GROUP BY 1
"""
)

POINT_DAY_AVAILABILITY_SQL = with_feature_readings(
    f"""
, cp AS ({CONFIGURED_POINTS_SQL}),
days AS (
  SELECT CAST(unnest(generate_series(min(CAST(timezone('UTC', event_time) AS DATE)),
                                     max(CAST(timezone('UTC', event_time) AS DATE)),
                                     INTERVAL 1 DAY)) AS DATE) AS day
  FROM fr
),
filled AS (
  SELECT point, CAST(timezone('UTC', event_time) AS DATE) AS day,
         count(DISTINCT epoch_us(event_time) // 600000000) AS windows_with_data
  FROM fr GROUP BY 1, 2
)
SELECT cp.point, days.day, coalesce(filled.windows_with_data, 0) AS windows_with_data,
  coalesce(filled.windows_with_data, 0) / 144.0 AS availability
FROM cp CROSS JOIN days LEFT JOIN filled ON filled.point = cp.point AND filled.day = days.day
"""
)
