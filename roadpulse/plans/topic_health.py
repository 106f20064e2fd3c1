"""Health of the readings topic: offsets, copies, re-sends, late records and message fate.

These reports look at records rather than readings. A record is identified
by (topic, partition, offset); a redelivered copy repeats all three and its
bytes. Re-sent payloads are matched by record key and a SHA-256 digest of
the value, so the shuffle carries 32 bytes per record instead of a payload
that can reach tens of kilobytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.readings import decode_utf8
from roadpulse.functions.time import seconds_between, utc_date
from roadpulse.operators import cleaning
from roadpulse.operators.sequences import newest_before
from roadpulse.plans.readings import CLEANED_READINGS_SQL, RAW_INGEST_SQL
from roadpulse.schemas import READING_FIELDS

LATENESS = "10 minutes"
LATENESS_SECONDS = 600
#: Records whose keys one task compares at a time.
RECORDS_PER_TASK = 500_000


def topic_partition_summary(records: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct offsets, gaps and event-time range."""
    s = records.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.countDistinct("offset").alias("distinct_offsets"),
        F.min("timestamp").alias("min_time"),
        F.max("timestamp").alias("max_time"),
    )
    gaps = F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")
    return s.select(
        "topic",
        "partition",
        "min_offset",
        "max_offset",
        "distinct_offsets",
        gaps.alias("offset_gaps"),
        "min_time",
        "max_time",
    )


def duplicate_delivery_report(records: DataFrame) -> DataFrame:
    """Per partition: rows, distinct records, redelivered copies and re-sent payloads.

    A re-sent record repeats the key and value bytes of an earlier offset of
    its partition; every such later offset counts once.
    """
    per_record = records.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("key").alias("key"),
        F.first(F.unhex(F.sha2("value", 256))).alias("digest"),
    )
    per_payload = per_record.groupBy("topic", "partition", "key", "digest").agg(
        F.count(F.lit(1)).alias("offsets"), F.sum("copies").alias("rows")
    )
    report = per_payload.groupBy("partition").agg(
        F.sum("rows").cast("long").alias("records"),
        F.sum("offsets").cast("long").alias("distinct_records"),
        F.sum(F.col("offsets") - 1).cast("long").alias("resent"),
    )
    return report.select(
        "partition",
        "records",
        "distinct_records",
        (F.col("records") - F.col("distinct_records")).alias("redelivered"),
        "resent",
    )


def key_point_mismatch(raw: DataFrame) -> DataFrame:
    """Pairs of record key and raw payload point that differ, with records and partitions.

    Copies of a record count once; a NULL key or point differs from any
    text, and two NULLs are equal.
    """
    differing = raw.filter(~F.col("message_key").eqNullSafe(F.col("point")))
    return differing.groupBy("message_key", "point").agg(
        F.countDistinct("topic", "partition", "offset").alias("records"),
        F.countDistinct("partition").alias("partitions"),
    )


def dedup_key_collisions(ingest: DataFrame, tasks: int) -> DataFrame:
    """(key, offset, cleaned point) triples that distinct records share, so ingest would merge them.

    Hardly any triple repeats, so counting needs memory for every record. The triples
    are dealt to ``tasks`` first; then no task counts more than its part of them.
    """
    triple = ["message_key", "offset", "point"]
    places = ingest.select(*triple, "partition", "topic").repartition(tasks, *triple).distinct()
    per_partition = places.groupBy(*triple, "partition").agg(F.count("*").alias("topics"))
    groups = per_partition.groupBy(*triple).agg(F.sum("topics").alias("records"), F.count("*").alias("partitions"))
    return groups.filter(F.col("records") >= 2)


def late_readings(
    records: DataFrame, lateness_seconds: int = LATENESS_SECONDS, offsets_per_chunk: int = 1_000_000
) -> DataFrame:
    """Records whose time is more than ``lateness_seconds`` behind the newest earlier record.

    "Earlier" means a smaller offset in the same topic partition. The running
    maximum is computed per chunk of offsets and stitched across chunks, so a
    partition's records are spread over many tasks (see ``newest_before``).
    """
    keyed = records.select(
        "topic", "partition", "offset", "timestamp", decode_utf8("key").alias("message_key")
    )
    with_max = newest_before(
        keyed, ["topic", "partition"], "offset", "timestamp", offsets_per_chunk
    )
    late = with_max.filter(
        F.unix_micros("timestamp")
        < F.unix_micros("newest_before") - F.lit(lateness_seconds * 1_000_000)
    )
    return late.dropDuplicates(["topic", "partition", "offset"]).select(
        "topic",
        "partition",
        "offset",
        "message_key",
        "timestamp",
        "newest_before",
        seconds_between("newest_before", "timestamp").alias("lateness_seconds"),
    )


def message_quality_report(raw: DataFrame) -> DataFrame:
    """Per cleaned point and UTC day of the record time: records by fate under both profiles."""
    malformed = F.lit(True)
    for f in READING_FIELDS:
        malformed = malformed & F.col(f).isNull()
    flagged = cleaning.clean_reading(raw.withColumn("_malformed", malformed))
    c = F.col
    return flagged.groupBy("point", utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(c("_malformed"), 1)).alias("malformed"),
        F.count(F.when(cleaning.ingest_validity(), 1)).alias("ingest_kept"),
        F.count(F.when(cleaning.feature_validity(), 1)).alias("feature_kept"),
        F.count(F.when(c("freeFlowSpeed") <= 0, 1)).alias("bad_free_flow"),
        F.count(F.when(~c("confidence").between(0.0, 1.0), 1)).alias("bad_confidence"),
        F.count(F.when(c("currentSpeed") < 0, 1)).alias("negative_speed"),
        F.count(F.when(c("freeFlowTravelTime") <= 0, 1)).alias("zero_free_flow_time"),
    )


TOPIC_PARTITION_SUMMARY_SQL = """
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
  count(DISTINCT "offset") AS distinct_offsets,
  max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS offset_gaps,
  min("timestamp") AS min_time, max("timestamp") AS max_time
FROM flow_messages GROUP BY 1, 2
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", key, value FROM flow_messages
), resends AS (
  SELECT "partition", sum(n - 1) AS resent FROM (
    SELECT topic, "partition", key, value, count(*) AS n FROM recs GROUP BY ALL
  ) GROUP BY 1
), counts AS (
  SELECT "partition", count(*) AS records,
    count(DISTINCT (topic, "offset")) AS distinct_records
  FROM flow_messages GROUP BY 1
)
SELECT counts."partition", records, distinct_records, records - distinct_records AS redelivered,
  CAST(resent AS BIGINT) AS resent
FROM counts JOIN resends USING ("partition")
"""

KEY_POINT_MISMATCH_SQL = f"""
WITH raw AS ({RAW_INGEST_SQL})
SELECT message_key, point, count(DISTINCT (topic, "partition", "offset")) AS records,
  count(DISTINCT "partition") AS partitions
FROM raw WHERE message_key IS DISTINCT FROM point GROUP BY 1, 2
"""

DEDUP_KEY_COLLISIONS_SQL = f"""
WITH c AS ({CLEANED_READINGS_SQL})
SELECT message_key, "offset", point, count(DISTINCT (topic, "partition")) AS records,
  count(DISTINCT "partition") AS partitions
FROM c
WHERE currentSpeed >= 0 AND freeFlowSpeed > 0 AND confidence BETWEEN 0.0 AND 1.0
GROUP BY 1, 2, 3 HAVING count(DISTINCT (topic, "partition")) >= 2
"""

LATE_READINGS_SQL = """
WITH recs AS (SELECT DISTINCT topic, "partition", "offset", key, "timestamp" FROM flow_messages),
m AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM recs
)
SELECT topic, "partition", "offset", decode(key) AS message_key, "timestamp", newest_before,
  CAST(trunc((epoch_us(newest_before) - epoch_us("timestamp")) / 1000000) AS BIGINT)
    AS lateness_seconds
FROM m WHERE "timestamp" < newest_before - INTERVAL 10 MINUTE
"""

MESSAGE_QUALITY_REPORT_SQL = f"""
WITH raw AS ({RAW_INGEST_SQL}),
flagged AS (
  SELECT *, point IS NULL AND currentSpeed IS NULL AND freeFlowSpeed IS NULL
    AND currentTravelTime IS NULL AND freeFlowTravelTime IS NULL AND confidence IS NULL
    AND roadClosure IS NULL AND frc IS NULL AS malformed
  FROM raw
),
c AS (
  SELECT coalesce(trim(point, ' '), 'UNKNOWN') AS point, malformed,
    CASE WHEN currentSpeed IS NULL OR isnan(currentSpeed) THEN 0.0 ELSE currentSpeed END AS cs,
    CASE WHEN freeFlowSpeed IS NULL OR isnan(freeFlowSpeed) THEN 0.0 ELSE freeFlowSpeed END AS ffs,
    coalesce(freeFlowTravelTime, 0) AS fft,
    CASE WHEN confidence IS NULL OR isnan(confidence) THEN 0.0 ELSE confidence END AS conf,
    CAST(timezone('UTC', "timestamp") AS DATE) AS day
  FROM flagged
)
SELECT point, day, count(*) AS records, count(*) FILTER (WHERE malformed) AS malformed,
  count(*) FILTER (WHERE cs >= 0 AND ffs > 0 AND conf BETWEEN 0 AND 1) AS ingest_kept,
  count(*) FILTER (WHERE ffs > 0 AND fft > 0 AND conf BETWEEN 0 AND 1) AS feature_kept,
  count(*) FILTER (WHERE ffs <= 0) AS bad_free_flow,
  count(*) FILTER (WHERE NOT (conf BETWEEN 0 AND 1)) AS bad_confidence,
  count(*) FILTER (WHERE cs < 0) AS negative_speed,
  count(*) FILTER (WHERE fft <= 0) AS zero_free_flow_time
FROM c GROUP BY 1, 2
"""
