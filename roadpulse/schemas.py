"""Schemas shared by every job: the readings topic, the API log and the outputs.

Column names are shared by the collector, the topic, the
ingest jobs, the feature table and the delay model, so they keep their
camelCase spelling.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One reading as published on the topic, all fields nullable.
READING_SCHEMA = T.StructType(
    [
        T.StructField("point", T.StringType()),
        T.StructField("currentSpeed", T.DoubleType()),
        T.StructField("freeFlowSpeed", T.DoubleType()),
        T.StructField("currentTravelTime", T.IntegerType()),
        T.StructField("freeFlowTravelTime", T.IntegerType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("roadClosure", T.BooleanType()),
        T.StructField("frc", T.StringType()),
    ]
)
READING_FIELDS = [f.name for f in READING_SCHEMA.fields]
DOUBLE_FIELDS = ["currentSpeed", "freeFlowSpeed", "confidence"]
INT_FIELDS = ["currentTravelTime", "freeFlowTravelTime"]

# Defaults that stand in for a missing field, in both the collector and the consumers.
UNKNOWN = "UNKNOWN"

# A record of the readings topic, as a Kafka source delivers it.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
POSITION_COLUMNS = ["topic", "partition", "offset", "timestamp"]

# One logged answer of the flow-segment API.
RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("point", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# Raw ingest: the record key, the eight parsed fields and the record position.
RAW_INGEST_COLUMNS = ["message_key", *READING_FIELDS, *POSITION_COLUMNS]

# Readings kept by the feature profile, before aggregation.
FEATURE_READING_COLUMNS = [
    *RAW_INGEST_COLUMNS,
    "event_time",
    "congestion_ratio",
    "delay_seconds",
    "traffic_condition",
]

# Readings kept by the ingest profile.
CLEAN_INGEST_COLUMNS = [
    *RAW_INGEST_COLUMNS,
    "congestion_ratio",
    "delay_seconds",
    "traffic_condition",
    "processed_at",
]

# The 10-minute window feature table.
WINDOW_FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("point", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("avg_speed_10min", T.DoubleType()),
        T.StructField("avg_delay_10min", T.DoubleType()),
        T.StructField("avg_congestion_10min", T.DoubleType()),
        T.StructField("max_speed_10min", T.DoubleType()),
        T.StructField("min_speed_10min", T.DoubleType()),
        T.StructField("traffic_events_10min", T.LongType()),
    ]
)
WINDOW_FEATURE_COLUMNS = [f.name for f in WINDOW_FEATURE_SCHEMA.fields]

# The delay-model table: one row per valid reading.
MODEL_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("point", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("currentSpeed", T.DoubleType()),
        T.StructField("freeFlowSpeed", T.DoubleType()),
        T.StructField("congestion_ratio", T.DoubleType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("frc", T.StringType()),
        T.StructField("avg_speed_last10min", T.DoubleType()),
        T.StructField("avg_delay_last10min", T.DoubleType()),
        T.StructField("delay_seconds", T.IntegerType()),
    ]
)
MODEL_TABLE_COLUMNS = [f.name for f in MODEL_TABLE_SCHEMA.fields]

# Model inputs, in the order the feature vector packs them.
MODEL_INPUTS = [
    "currentSpeed",
    "freeFlowSpeed",
    "congestion_ratio",
    "hour",
    "frc_index",
    "avg_speed_last10min",
    "avg_delay_last10min",
]
MODEL_LABEL = "delay_seconds"
