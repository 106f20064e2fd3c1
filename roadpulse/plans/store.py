"""Persisted readings and offset-range reads of the topic.

``write_parsed_readings`` stores feature readings once, partitioned by UTC
day (never by point, which would make one folder per point and a huge
folder for the busy one). A rerun overwrites only the days it covers, so
rows are never doubled and other days stay untouched.

``merge_offset_ranges`` writes a backfill into that table: within the days
it touches, the backfilled offsets replace the stored ones, so a backfill
can be rerun without doubling rows.

``merge_windows`` does the same for recomputed windows of the feature table.

``offset_range`` selects records by partition and inclusive offset range
with plain comparisons that Spark pushes into the Parquet scan, so row
groups outside the ranges are skipped; on a live topic
``roadpulse.sources.topic.read_topic_range`` reads the same ranges from Kafka.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.functions.time import utc_date
from roadpulse.plans.readings import FEATURE_READINGS_SQL, with_feature_readings
from roadpulse.schemas import FEATURE_READING_COLUMNS, WINDOW_FEATURE_COLUMNS, WINDOW_FEATURE_SCHEMA
from roadpulse.workspace import exists, materialize

_CORRECTIONS_SCHEMA = T.StructType([*WINDOW_FEATURE_SCHEMA.fields, T.StructField("day", T.DateType())])


def _replace_days(rows: DataFrame, path: str) -> None:
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def write_parsed_readings(valid: DataFrame, path: str) -> None:
    """Write feature readings with their UTC ``day``, replacing only the days present."""
    _replace_days(valid.select(*FEATURE_READING_COLUMNS, utc_date("event_time").alias("day")), path)


def read_parsed_readings(spark: SparkSession, path: str) -> DataFrame:
    """The stored readings, in the feature-reading column order plus ``day``."""
    # A day that a backfill left without readings holds one row of nulls.
    df = spark.read.parquet(path).filter("event_time IS NOT NULL")
    return df.select(*FEATURE_READING_COLUMNS, F.col("day").cast(T.DateType()).alias("day"))


def in_offset_ranges(ranges: dict[int, tuple[int, int]]) -> Column:
    parts = [
        (F.col("partition") == F.lit(p)) & F.col("offset").between(lo, hi)
        for p, (lo, hi) in sorted(ranges.items())
    ]
    return reduce(lambda a, b: a | b, parts) if parts else F.lit(False)


def offset_range(records: DataFrame, ranges: dict[int, tuple[int, int]]) -> DataFrame:
    """Records whose partition has a range and whose offset lies in it, copies included."""
    return records.filter(in_offset_ranges(ranges))


def merge_offset_ranges(
    spark: SparkSession, backfill: DataFrame, path: str, ranges: dict[int, tuple[int, int]]
) -> None:
    """Merge re-ingested readings of ``ranges`` into the stored readings at ``path``.

    Stored rows of the requested offsets are replaced by the backfilled ones,
    also where a record is no longer valid and nothing takes its place. All
    other rows are kept, and days without any such row are not rewritten. Running the same backfill twice leaves
    the table as after the first run. The merged days are staged in the
    shared folder first, because a table cannot be overwritten while it is
    being read.
    """
    fresh = backfill.select(*FEATURE_READING_COLUMNS, utc_date("event_time").alias("day"))
    if not exists(spark, path):
        write_parsed_readings(backfill, path)
        return
    stored = read_parsed_readings(spark, path)
    replaced = stored.filter(in_offset_ranges(ranges))
    days = materialize(spark, fresh.select("day").union(replaced.select("day")).distinct(), "touched_days")
    kept = stored.join(days, "day", "left_semi").filter(~in_offset_ranges(ranges))
    merged = materialize(spark, kept.select(*fresh.columns).unionByName(fresh), "merged_days")
    emptied = days.join(merged, "day", "left_anti")
    _replace_days(merged.unionByName(emptied, allowMissingColumns=True), path)


def merge_windows(spark: SparkSession, recomputed: DataFrame, path: str) -> None:
    """Merge recomputed windows into the corrections at ``path``, one row per point and window.

    Only the UTC days that hold a recomputed window are rewritten, and running the
    same merge twice changes nothing.
    """
    fresh = recomputed.select(*WINDOW_FEATURE_COLUMNS, utc_date("window_start").alias("day"))
    if exists(spark, path):
        stored = spark.read.schema(_CORRECTIONS_SCHEMA).parquet(path)
        kept = stored.join(fresh.select("day").distinct(), "day", "left_semi").join(
            fresh.select("point", "window_start"), ["point", "window_start"], "left_anti"
        )
        fresh = materialize(spark, fresh.unionByName(kept), "merged_windows")
    _replace_days(fresh, path)


def with_corrections(spark: SparkSession, appended: DataFrame, path: str) -> DataFrame:
    """``appended`` windows, those with a correction at ``path`` replaced by it; new ones are added."""
    if not exists(spark, path):
        return appended
    corrected = spark.read.schema(_CORRECTIONS_SCHEMA).parquet(path).select(*WINDOW_FEATURE_COLUMNS)
    keys = ["point", "window_start"]
    return appended.join(corrected.select(*keys), keys, "left_anti").unionByName(corrected)


def later_half(ranges: dict[int, tuple[int, int]]) -> dict[int, tuple[int, int]]:
    """The later half of each inclusive range."""
    return {p: ((lo + hi) // 2 + 1, hi) for p, (lo, hi) in ranges.items()}


def full_offset_ranges(records: DataFrame) -> dict[int, tuple[int, int]]:
    """Each partition's smallest and largest offset: one small row per partition."""
    bounds = records.groupBy("partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    return {r["partition"]: (r["lo"], r["hi"]) for r in bounds.collect()}


STORED_READINGS_SQL = with_feature_readings(
    "SELECT *, CAST(timezone('UTC', event_time) AS DATE) AS day FROM fr"
)

# With every partition's whole range the backfill is all feature readings.
BACKFILL_ALL_OFFSETS_SQL = FEATURE_READINGS_SQL
