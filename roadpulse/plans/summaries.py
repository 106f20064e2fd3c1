"""Summaries of valid readings by point, day, hour and road class.

Every aggregate is algebraic or a mergeable sketch (count, sum, mean,
min/max, arg-max over a struct, HyperLogLog, quantile summaries), so Spark
combines each map task's rows before the shuffle. A point that holds a large
share of all readings therefore sends one partial row per group and task,
not its readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import readings as R
from roadpulse.functions.time import iso_day_of_week, utc_date, utc_hour, utc_hour_start
from roadpulse.operators.sequences import dense_rank_desc
from roadpulse.plans.readings import BANDS_LABEL_SQL, with_feature_readings

# UTC hours that count as peak hours for the travel time index.
PEAK_HOURS = (7, 8, 16, 17)


def daily_point_summary(valid: DataFrame) -> DataFrame:
    """Per point and UTC day: readings, mean speed and ratio, mean and total delay, closures."""
    return valid.groupBy("point", utc_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("currentSpeed").alias("avg_speed"),
        F.avg("congestion_ratio").alias("avg_congestion"),
        F.avg("delay_seconds").alias("avg_delay"),
        F.sum("delay_seconds").cast("long").alias("total_delay"),
        F.count(F.when(F.col("roadClosure"), 1)).alias("closed_readings"),
    )


def hourly_congestion_profile(valid: DataFrame) -> DataFrame:
    """Each point's typical day: mean ratio, speed and delay by UTC hour of day."""
    return valid.groupBy("point", utc_hour("event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("congestion_ratio").alias("avg_congestion"),
        F.avg("currentSpeed").alias("avg_speed"),
        F.avg("delay_seconds").alias("avg_delay"),
    )


def peak_hour_by_point(hourly: DataFrame) -> DataFrame:
    """Each point's hour with the lowest mean ratio (slowest traffic); ties go to the earliest hour."""
    best = hourly.groupBy("point").agg(
        F.min(F.struct("avg_congestion", "hour", "readings")).alias("best")
    )
    return best.select(
        "point",
        F.col("best.hour").alias("peak_hour"),
        F.col("best.avg_congestion").alias("avg_congestion"),
        F.col("best.readings").alias("readings"),
    )


def weekday_hour_profile(valid: DataFrame) -> DataFrame:
    """Network-wide mean ratio and share of heavy-or-worse readings by weekday and UTC hour."""
    return valid.groupBy(
        iso_day_of_week(utc_date("event_time")).alias("day_of_week"),
        utc_hour("event_time").alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("congestion_ratio").alias("avg_congestion"),
        F.avg(F.when(R.is_congested("traffic_condition"), 1.0).otherwise(0.0)).alias(
            "congested_share"
        ),
    )


def frc_summary(valid: DataFrame) -> DataFrame:
    """Per road class: readings, distinct points and mean speed, free-flow speed, ratio, delay."""
    return valid.groupBy("frc").agg(
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct("point").alias("points"),
        F.avg("currentSpeed").alias("avg_speed"),
        F.avg("freeFlowSpeed").alias("avg_free_flow_speed"),
        F.avg("congestion_ratio").alias("avg_congestion"),
        F.avg("delay_seconds").alias("avg_delay"),
    )


def speed_histogram(valid: DataFrame, bin_width: float = 5.0) -> DataFrame:
    """Readings per point and speed bin of ``bin_width`` mph; negative speeds get negative bins."""
    bin_start = (F.floor(F.col("currentSpeed") / bin_width) * bin_width).cast("double")
    return valid.groupBy("point", bin_start.alias("bin_start")).agg(
        F.count(F.lit(1)).alias("readings")
    )


def point_delay_rank_daily(daily: DataFrame) -> DataFrame:
    """Per day, dense rank of points by total delay, highest first.

    A day with more points than one task should sort is ranked over value
    ranges in parallel rather than in one window task (see ``dense_rank_desc``).
    """
    ranked = dense_rank_desc(daily.select("point", "day", "total_delay"), "day", "total_delay")
    return ranked.select("point", "day", "total_delay", "rank")


def travel_time_index_daily(valid: DataFrame) -> DataFrame:
    """Per point and day: observed over free-flow travel time, as a ratio of sums, also at peak hours."""
    peak = utc_hour("event_time").isin(*PEAK_HOURS)
    return valid.groupBy("point", utc_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.try_divide(
            F.sum("currentTravelTime").cast("double"), F.sum("freeFlowTravelTime").cast("double")
        ).alias("travel_time_index"),
        F.try_divide(
            F.sum(F.when(peak, F.col("currentTravelTime"))).cast("double"),
            F.sum(F.when(peak, F.col("freeFlowTravelTime"))).cast("double"),
        ).alias("peak_index"),
    )


def window_feature_rollup(valid: DataFrame) -> DataFrame:
    """Daily means by point, by road class and over the network, in one pass.

    The three groupings share one scan and one shuffle through grouping sets;
    ``level`` names the grouping and its unused columns are NULL.
    """
    day = utc_date("event_time").alias("day")
    grouped = valid.select(day, "point", "frc", "currentSpeed", "congestion_ratio", "delay_seconds")
    agg = grouped.groupingSets(
        [["day", "point"], ["day", "frc"], ["day"]], "day", "point", "frc"
    ).agg(
        F.grouping("point").alias("_gp"),
        F.grouping("frc").alias("_gf"),
        F.count(F.lit(1)).alias("readings"),
        F.avg("currentSpeed").alias("avg_speed"),
        F.avg("congestion_ratio").alias("avg_congestion"),
        F.avg("delay_seconds").alias("avg_delay"),
    )
    level = (
        F.when((F.col("_gp") == 0), F.lit("point"))
        .when(F.col("_gf") == 0, F.lit("frc"))
        .otherwise(F.lit("all"))
    )
    return agg.select(
        level.alias("level"),
        "day",
        "point",
        "frc",
        "readings",
        "avg_speed",
        "avg_congestion",
        "avg_delay",
    )


def distinct_points_per_hour(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC hour: exact readings and a HyperLogLog estimate of distinct points."""
    return valid.groupBy(utc_hour_start("event_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("point", rsd).alias("points"),
    )


def speed_percentiles_by_point_day(valid: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per point and day: readings and approximate 50th, 85th and 95th percentile speeds.

    Quantile summaries merge across tasks; with ``accuracy`` 10,000 a
    returned value's rank is within 0.01% of the group size of the exact rank.
    """
    q = F.percentile_approx("currentSpeed", [0.5, 0.85, 0.95], accuracy)
    return (
        valid.groupBy("point", utc_date("event_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
        .select(
            "point",
            "day",
            "readings",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p85"),
            F.col("q")[2].alias("p95"),
        )
    )


def condition_label_disagreements(both_labels: DataFrame) -> DataFrame:
    """Readings per pair of banded and threshold labels, and whether the pair agrees."""
    counts = both_labels.groupBy("bands_label", "thresholds_label").agg(
        F.count(F.lit(1)).alias("readings")
    )
    return counts.withColumn("agree", F.col("bands_label") == F.col("thresholds_label"))


def point_attribute_drift(valid: DataFrame) -> DataFrame:
    """Points whose road class, free-flow speed or free-flow time take more than one value."""
    counts = valid.groupBy("point").agg(
        F.countDistinct("frc").alias("frc_values"),
        F.countDistinct("freeFlowSpeed").alias("free_flow_speed_values"),
        F.countDistinct("freeFlowTravelTime").alias("free_flow_time_values"),
        F.count(F.lit(1)).alias("readings"),
    )
    return counts.filter(
        (F.col("frc_values") > 1)
        | (F.col("free_flow_speed_values") > 1)
        | (F.col("free_flow_time_values") > 1)
    )


def latest_point_status(valid: DataFrame) -> DataFrame:
    """Each point's latest reading; ties go to the greatest partition, then offset."""
    latest = valid.groupBy("point").agg(
        F.max(
            F.struct(
                "event_time",
                "partition",
                "offset",
                "currentSpeed",
                "congestion_ratio",
                "delay_seconds",
                "roadClosure",
                "traffic_condition",
            )
        ).alias("s")
    )
    return latest.select(
        "point",
        "s.event_time",
        "s.currentSpeed",
        "s.congestion_ratio",
        "s.delay_seconds",
        "s.roadClosure",
        "s.traffic_condition",
    )


_DAY = "CAST(timezone('UTC', event_time) AS DATE)"
_HOUR = "CAST(hour(timezone('UTC', event_time)) AS INTEGER)"

DAILY_POINT_SUMMARY_SQL = with_feature_readings(
    f"""
SELECT point, {_DAY} AS day, count(*) AS readings, avg(currentSpeed) AS avg_speed,
  avg(congestion_ratio) AS avg_congestion, avg(delay_seconds) AS avg_delay,
  CAST(sum(delay_seconds) AS BIGINT) AS total_delay,
  count(*) FILTER (WHERE roadClosure) AS closed_readings
FROM fr GROUP BY 1, 2
"""
)

HOURLY_CONGESTION_PROFILE_SQL = with_feature_readings(
    f"""
SELECT point, {_HOUR} AS hour, count(*) AS readings, avg(congestion_ratio) AS avg_congestion,
  avg(currentSpeed) AS avg_speed, avg(delay_seconds) AS avg_delay
FROM fr GROUP BY 1, 2
"""
)

PEAK_HOUR_BY_POINT_SQL = f"""
WITH h AS ({HOURLY_CONGESTION_PROFILE_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY point ORDER BY avg_congestion, hour) AS rn FROM h
)
SELECT point, hour AS peak_hour, avg_congestion, readings FROM ranked WHERE rn = 1
"""

WEEKDAY_HOUR_PROFILE_SQL = with_feature_readings(
    f"""
SELECT CAST(isodow({_DAY}) AS INTEGER) AS day_of_week, {_HOUR} AS hour, count(*) AS readings,
  avg(congestion_ratio) AS avg_congestion,
  avg(CASE WHEN traffic_condition IN ('HEAVY', 'STAND STILL', 'CLOSED') THEN 1.0 ELSE 0.0 END)
    AS congested_share
FROM fr GROUP BY 1, 2
"""
)

FRC_SUMMARY_SQL = with_feature_readings(
    """
SELECT frc, count(*) AS readings, count(DISTINCT point) AS points, avg(currentSpeed) AS avg_speed,
  avg(freeFlowSpeed) AS avg_free_flow_speed, avg(congestion_ratio) AS avg_congestion,
  avg(delay_seconds) AS avg_delay
FROM fr GROUP BY 1
"""
)

SPEED_HISTOGRAM_SQL = with_feature_readings(
    """
SELECT point, CAST(5 * floor(currentSpeed / 5) AS DOUBLE) AS bin_start, count(*) AS readings
FROM fr GROUP BY 1, 2
"""
)

POINT_DELAY_RANK_DAILY_SQL = f"""
WITH d AS ({DAILY_POINT_SUMMARY_SQL})
SELECT point, day, total_delay,
  CAST(dense_rank() OVER (PARTITION BY day ORDER BY total_delay DESC) AS INTEGER) AS rank
FROM d
"""

TRAVEL_TIME_INDEX_DAILY_SQL = with_feature_readings(
    f"""
SELECT point, {_DAY} AS day, count(*) AS readings,
  CAST(sum(currentTravelTime) AS DOUBLE) / sum(freeFlowTravelTime) AS travel_time_index,
  CAST(sum(currentTravelTime) FILTER (WHERE {_HOUR} IN (7, 8, 16, 17)) AS DOUBLE)
    / sum(freeFlowTravelTime) FILTER (WHERE {_HOUR} IN (7, 8, 16, 17)) AS peak_index
FROM fr GROUP BY 1, 2
"""
)

WINDOW_FEATURE_ROLLUP_SQL = with_feature_readings(
    f"""
SELECT CASE WHEN grouping(point) = 0 THEN 'point' WHEN grouping(frc) = 0 THEN 'frc' ELSE 'all' END
    AS level,
  {_DAY} AS day, point, frc, count(*) AS readings, avg(currentSpeed) AS avg_speed,
  avg(congestion_ratio) AS avg_congestion, avg(delay_seconds) AS avg_delay
FROM fr GROUP BY GROUPING SETS (({_DAY}, point), ({_DAY}, frc), ({_DAY}))
"""
)

DISTINCT_POINTS_PER_HOUR_SQL = with_feature_readings(
    """
SELECT to_timestamp((epoch_us(event_time) // 3600000000) * 3600) AS hour_start,
  count(*) AS readings, count(DISTINCT point) AS points
FROM fr GROUP BY 1
"""
)

# Exact percentiles at rank ceil(q * n); the Spark plan may return a value
# whose rank is off by at most a small fraction of the group.
SPEED_PERCENTILES_BY_POINT_DAY_SQL = with_feature_readings(
    f"""
, g AS (
  SELECT point, {_DAY} AS day, count(*) AS n, list_sort(list(currentSpeed)) AS s
  FROM fr GROUP BY 1, 2
)
SELECT point, day, n AS readings,
  s[CAST(greatest(ceil(0.5 * n), 1) AS BIGINT)] AS p50,
  s[CAST(greatest(ceil(0.85 * n), 1) AS BIGINT)] AS p85,
  s[CAST(greatest(ceil(0.95 * n), 1) AS BIGINT)] AS p95
FROM g
"""
)

CONDITION_LABEL_DISAGREEMENTS_SQL = with_feature_readings(
    f"""
, both_labels AS (
  SELECT {BANDS_LABEL_SQL} AS bands_label, traffic_condition AS thresholds_label
  FROM fr WHERE currentSpeed >= 0
)
SELECT bands_label, thresholds_label, count(*) AS readings,
  bands_label = thresholds_label AS agree
FROM both_labels GROUP BY 1, 2
"""
)

POINT_ATTRIBUTE_DRIFT_SQL = with_feature_readings(
    """
SELECT point, count(DISTINCT frc) AS frc_values,
  count(DISTINCT freeFlowSpeed) AS free_flow_speed_values,
  count(DISTINCT freeFlowTravelTime) AS free_flow_time_values, count(*) AS readings
FROM fr GROUP BY 1
HAVING count(DISTINCT frc) > 1 OR count(DISTINCT freeFlowSpeed) > 1
    OR count(DISTINCT freeFlowTravelTime) > 1
"""
)

LATEST_POINT_STATUS_SQL = with_feature_readings(
    """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY point
                               ORDER BY event_time DESC, "partition" DESC, "offset" DESC) AS rn
  FROM fr
)
SELECT point, event_time, currentSpeed, congestion_ratio, delay_seconds, roadClosure,
  traffic_condition
FROM ranked WHERE rn = 1
"""
)
