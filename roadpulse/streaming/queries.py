"""Structured Streaming jobs over the readings topic.

Each ``*_stream`` function turns the topic stream into the job's streaming
DataFrame with the same cleaning functions the batch plans use. ``run``
starts a query on a sink with a checkpoint and either keeps it running on a
processing-time trigger (live) or processes everything available and stops
(backfills, replays and tests).

Stateful jobs keep their state in the checkpoint folder: window aggregates
until the watermark closes them, de-duplication keys (unbounded in the
clean ingest, as it keeps no event-time bound; bounded by the watermark in
``dedup_redeliveries_bounded_stream``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions import readings as R
from roadpulse.functions.time import MICROS_PER_MINUTE, floor_micros
from roadpulse.operators import cleaning
from roadpulse.plans.readings import (
    BANDS_LABEL_SQL,
    CLEANED_READINGS_SQL,
    FEATURE_READINGS_SQL,
    RAW_INGEST_SQL,
)
from roadpulse.schemas import CLEAN_INGEST_COLUMNS, RAW_INGEST_COLUMNS

WATERMARK = "10 minutes"
FEATURE_TRIGGER = "30 seconds"
CLEAN_INGEST_KEYS = ("message_key", "offset", "point")
RECORD_KEYS = ("topic", "partition", "offset")


@dataclass(frozen=True)
class Sink:
    """Where a query writes: a format with its path (or options) and a checkpoint folder.

    Give every query a checkpoint in the shared folder. Without one Spark
    keeps a throw-away checkpoint on the driver's local disk; for a view
    that should start over on every restart (the raw console view), use a
    fresh shared folder per start instead.
    """

    format: str = "parquet"
    path: str | None = None
    checkpoint: str | None = None
    options: tuple[tuple[str, str], ...] = ()


def console(truncate: bool = False) -> Sink:
    """Print each micro-batch; untruncated by default so every field is visible."""
    return Sink(format="console", options=(("truncate", str(truncate).lower()),))


def run(
    stream: DataFrame,
    sink: Sink,
    *,
    output_mode: str = "append",
    trigger: str | None = None,
    available_now: bool = False,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` on ``sink``; with ``available_now`` it stops once the input is consumed."""
    writer = stream.writeStream.format(sink.format).outputMode(output_mode)
    if sink.path is not None:
        writer = writer.option("path", sink.path)
    if sink.checkpoint is not None:
        writer = writer.option("checkpointLocation", sink.checkpoint)
    for k, v in sink.options:
        writer = writer.option(k, v)
    if name is not None:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger is not None:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def run_to_end(stream: DataFrame, sink: Sink, output_mode: str = "append") -> StreamingQuery:
    """Process all available input, then stop; raises if the query failed."""
    query = run(stream, sink, output_mode=output_mode, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def late_rows_dropped(query: StreamingQuery) -> int:
    """Rows the query's stateful operators dropped as late, over its recent micro-batches.

    In append mode a reading whose window was already emitted is dropped
    silently; this count makes the loss visible for monitoring.
    """
    return sum(
        op.get("numRowsDroppedByWatermark", 0)
        for progress in query.recentProgress
        for op in progress.get("stateOperators", [])
    )


def raw_ingest_stream(records: DataFrame) -> DataFrame:
    """Every record as a flat reading row with its position; stateless, no checkpoint needed."""
    return cleaning.raw_readings(records).select(*RAW_INGEST_COLUMNS)


def clean_ingest_stream(
    records: DataFrame, keys: tuple[str, ...] = CLEAN_INGEST_KEYS, processed_at=None
) -> DataFrame:
    """Clean, validate (ingest profile), de-duplicate, derive ratio, delay and the banded label.

    De-duplication keeps one row per ``keys``, NULL equal to NULL. It has no
    event-time bound, so its state grows with the number of distinct keys;
    ``dedup_redeliveries_bounded_stream`` is the bounded alternative.
    """
    kept = cleaning.ingest_readings(records).dropDuplicates(list(keys))
    labelled = cleaning.with_metrics(kept, R.condition_by_bands)
    stamped = cleaning.with_processed_at(labelled, processed_at)
    return stamped.select(*CLEAN_INGEST_COLUMNS)


def dedup_redeliveries_bounded_stream(
    records: DataFrame, bound: str = WATERMARK, keys: tuple[str, ...] = RECORD_KEYS
) -> DataFrame:
    """Valid (ingest profile) records with redelivered copies removed within an event-time bound.

    State for a record is dropped once the watermark passes its event time
    plus ``bound``, so the state stays finite on an endless topic.
    """
    kept = cleaning.with_event_time(cleaning.ingest_readings(records))
    deduped = kept.withWatermark("event_time", bound).dropDuplicatesWithinWatermark(list(keys))
    return deduped.select(*RAW_INGEST_COLUMNS)


# What the streams produce when the whole topic arrives in one batch.

RAW_INGEST_STREAM_SQL = RAW_INGEST_SQL

# The processing time is not reproducible, so it is left NULL here.
CLEAN_INGEST_SQL = f"""
WITH c AS ({CLEANED_READINGS_SQL}),
kept AS (
  SELECT * FROM c WHERE currentSpeed >= 0 AND freeFlowSpeed > 0 AND confidence BETWEEN 0.0 AND 1.0
),
one AS (
  SELECT *, row_number() OVER (PARTITION BY message_key, "offset", point
                               ORDER BY "partition", "timestamp") AS rn
  FROM kept
),
m AS (SELECT * EXCLUDE (rn), currentSpeed / freeFlowSpeed AS congestion_ratio,
        currentTravelTime - freeFlowTravelTime AS delay_seconds FROM one WHERE rn = 1)
SELECT *, {BANDS_LABEL_SQL} AS traffic_condition, CAST(NULL AS TIMESTAMPTZ) AS processed_at FROM m
"""

DEDUP_REDELIVERIES_BOUNDED_SQL = f"""
WITH c AS ({CLEANED_READINGS_SQL})
SELECT DISTINCT * FROM c
WHERE currentSpeed >= 0 AND freeFlowSpeed > 0 AND confidence BETWEEN 0.0 AND 1.0
"""

SILENT_POINT_ALERTS_SQL = f"""
WITH d AS (SELECT DISTINCT point, event_time FROM ({FEATURE_READINGS_SQL})),
l AS (SELECT *, lead(event_time) OVER (PARTITION BY point ORDER BY event_time) AS following FROM d)
SELECT point, event_time AS last_seen, event_time + INTERVAL 30 MINUTE AS alert_at FROM l
WHERE (following IS NULL OR following > event_time + INTERVAL 30 MINUTE)
  AND event_time + INTERVAL 40 MINUTE <= (SELECT max(event_time) FROM d)
"""
