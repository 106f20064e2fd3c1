"""DataFrame steps from topic records to validated readings.

The same steps serve a batch scan of the landed topic and a live stream:

    decode_envelope -> flatten_reading            (raw ingest)
    -> clean_reading                               (trim, upper-case, defaults)
    -> valid_for_features | valid_for_ingest       (two validation profiles)
    -> with_metrics(thresholds | bands)            (ratio, delay, label)

Each step is a single projection or filter, so Catalyst collapses them into
one whole-stage-generated stage next to the scan, and prunes the JSON schema
down to the fields a query actually reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import readings as R
from roadpulse.schemas import (
    DOUBLE_FIELDS,
    FEATURE_READING_COLUMNS,
    INT_FIELDS,
    POSITION_COLUMNS,
    RAW_INGEST_COLUMNS,
    READING_FIELDS,
)


def decode_envelope(records: DataFrame) -> DataFrame:
    """Record key and value as text, with the record's position."""
    return records.select(
        R.decode_utf8("key").alias("message_key"),
        R.decode_utf8("value").alias("json_str"),
        *POSITION_COLUMNS,
    )


def flatten_reading(decoded: DataFrame) -> DataFrame:
    """Parse the message and lift its eight fields between the key and the position.

    The message is parsed exactly once per record, with the rules of
    ``parse_reading``. The parse sits in a one-element generator (``inline`` of
    a single struct): the optimizer pushes filters below projections, and a
    filter on parsed fields pushed below a plain projection would re-run the
    parse once per field it reads. A generator's output cannot be pushed
    through, so validation filters run on the parsed columns. For the same
    reason a second one checks the message as a whole: filters then stay short
    enough to be compiled.
    """
    framed = decoded.select("message_key", F.inline(F.array(R.framed_reading("json_str"))), *POSITION_COLUMNS)
    reading = R.whole_reading(F.col("items"), F.col("mark"), F.col("bare_nan"))
    fields = framed.select("message_key", F.inline(F.array(reading)), *POSITION_COLUMNS)
    return fields.select("message_key", *[R.typed_field(F.col(f), f) for f in READING_FIELDS], *POSITION_COLUMNS)


def raw_readings(records: DataFrame) -> DataFrame:
    """Every topic record as a flat reading row with its position, unfiltered."""
    return flatten_reading(decode_envelope(records))


def clean_reading(raw: DataFrame) -> DataFrame:
    """Normalize the text keys and replace missing values by their defaults.

    Point: surrounding spaces stripped, NULL as 'UNKNOWN'. Road class:
    trimmed and upper-cased, NULL as 'UNKNOWN'. NULL or NaN doubles are 0.0,
    NULL integers 0, a NULL closure flag false.
    """
    cleaned: dict[str, Column] = {
        "point": R.normalize_point("point"),
        "frc": R.normalize_frc("frc"),
        "roadClosure": R.fill_bool("roadClosure"),
    }
    cleaned.update({f: R.fill_double(f) for f in DOUBLE_FIELDS})
    cleaned.update({f: R.fill_int(f) for f in INT_FIELDS})
    return raw.select(*[cleaned[c].alias(c) if c in cleaned else F.col(c) for c in raw.columns])


def feature_validity() -> Column:
    """Feature profile: positive free-flow speed and time, confidence in [0, 1]."""
    return (
        (F.col("freeFlowSpeed") > 0)
        & (F.col("freeFlowTravelTime") > 0)
        & F.col("confidence").between(0.0, 1.0)
    )


def ingest_validity() -> Column:
    """Ingest profile: non-negative speed, positive free-flow speed, confidence in [0, 1]."""
    return (
        (F.col("currentSpeed") >= 0)
        & (F.col("freeFlowSpeed") > 0)
        & F.col("confidence").between(0.0, 1.0)
    )


def valid_for_features(cleaned: DataFrame) -> DataFrame:
    """Keep readings fit for the window features; negative speeds pass."""
    return cleaned.filter(feature_validity())


def valid_for_ingest(cleaned: DataFrame) -> DataFrame:
    """Keep readings fit for the clean ingest stream; a zero free-flow time passes."""
    return cleaned.filter(ingest_validity())


def with_metrics(readings: DataFrame, labeler=R.condition_by_thresholds) -> DataFrame:
    """Add congestion ratio, delay and the condition label chosen by ``labeler``."""
    ratio = R.congestion_ratio("currentSpeed", "freeFlowSpeed")
    return (
        readings.withColumn("congestion_ratio", ratio)
        .withColumn(
            "delay_seconds", R.delay_seconds("currentTravelTime", "freeFlowTravelTime")
        )
        .withColumn("traffic_condition", labeler("congestion_ratio", "roadClosure"))
    )


def with_event_time(readings: DataFrame) -> DataFrame:
    """Event time is the record time the producer set; the payload carries none."""
    return readings.withColumn("event_time", F.col("timestamp"))


def with_processed_at(readings: DataFrame, at: Column | None = None) -> DataFrame:
    """Stamp the processing time; pass a fixed ``at`` to make output reproducible."""
    return readings.withColumn("processed_at", F.current_timestamp() if at is None else at)


def feature_readings_from_raw(raw: DataFrame) -> DataFrame:
    """Valid readings under the feature profile, with event time, ratio, delay and label.

    No de-duplication: copies of a record stay, as the window features count them.
    """
    valid = with_event_time(valid_for_features(clean_reading(raw)))
    return with_metrics(valid).select(*FEATURE_READING_COLUMNS)


def feature_readings(records: DataFrame) -> DataFrame:
    """Topic records to valid feature-profile readings (see ``feature_readings_from_raw``)."""
    return feature_readings_from_raw(raw_readings(records))


def ingest_readings(records: DataFrame) -> DataFrame:
    """Topic records cleaned and kept by the ingest profile, before de-duplication."""
    return valid_for_ingest(clean_reading(raw_readings(records))).select(*RAW_INGEST_COLUMNS)
