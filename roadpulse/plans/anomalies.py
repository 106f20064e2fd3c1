"""Readings far slower than their point usually is at that hour of day.

Each point's typical speed per UTC hour (mean and standard deviation over
all its valid readings) is a small profile: one row per point and hour. It
is written once and joined back; Spark broadcasts it when its measured size
allows, and else shuffles and splits the partitions of busy points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.time import utc_hour
from roadpulse.plans.readings import with_feature_readings
from roadpulse.workspace import materialize

Z_LIMIT = -3.0
MIN_READINGS = 30


def speed_profile(valid: DataFrame) -> DataFrame:
    """Per point and UTC hour: readings, mean and population standard deviation of speed."""
    return valid.groupBy("point", utc_hour("event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("profile_readings"),
        F.avg("currentSpeed").alias("typical_speed"),
        F.stddev_pop("currentSpeed").alias("speed_stddev"),
    )


def speed_anomalies(
    spark: SparkSession,
    valid: DataFrame,
    z_limit: float = Z_LIMIT,
    min_readings: int = MIN_READINGS,
) -> DataFrame:
    """Readings whose speed is at least ``-z_limit`` deviations below the point's hourly mean.

    Only profiles with ``min_readings`` readings and a positive deviation
    are used; closed roads are left out, as their speed is 0 by definition.
    """
    profile = speed_profile(valid).filter(
        (F.col("profile_readings") >= min_readings) & (F.col("speed_stddev") > 0)
    )
    open_roads = valid.filter(~F.col("roadClosure")).withColumn("hour", utc_hour("event_time"))
    joined = open_roads.join(materialize(spark, profile, "speed_profile"), ["point", "hour"])
    z = (F.col("currentSpeed") - F.col("typical_speed")) / F.col("speed_stddev")
    return joined.withColumn("z_score", z).filter(F.col("z_score") <= z_limit).select(
        "point",
        "event_time",
        "partition",
        "offset",
        "hour",
        "currentSpeed",
        "typical_speed",
        "speed_stddev",
        "z_score",
        "traffic_condition",
    )


SPEED_ANOMALIES_SQL = with_feature_readings(
    """
, p AS (
  SELECT point, CAST(hour(timezone('UTC', event_time)) AS INTEGER) AS hour,
    count(*) AS n, avg(currentSpeed) AS typical_speed, stddev_pop(currentSpeed) AS speed_stddev
  FROM fr GROUP BY 1, 2
)
SELECT fr.point, fr.event_time, fr."partition", fr."offset", p.hour, fr.currentSpeed,
  p.typical_speed, p.speed_stddev,
  (fr.currentSpeed - p.typical_speed) / p.speed_stddev AS z_score, fr.traffic_condition
FROM fr JOIN p ON fr.point = p.point AND CAST(hour(timezone('UTC', fr.event_time)) AS INTEGER) = p.hour
WHERE NOT fr.roadClosure AND p.n >= 30 AND p.speed_stddev > 0
  AND (fr.currentSpeed - p.typical_speed) / p.speed_stddev <= -3.0
"""
)
