"""Reading-level views of the topic: raw, feature-profile and ingest-profile rows.

The SQL constants state the same rules in plain SQL over the landed
``flow_messages`` table; tests run them in DuckDB and compare the results
with the Spark plans. Other plans build on ``FEATURE_READINGS_SQL`` as a
common table expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import readings as R
from roadpulse.operators import cleaning


def raw_ingest(records: DataFrame) -> DataFrame:
    """Every record decoded into a flat reading row with its position, unfiltered."""
    return cleaning.raw_readings(records)


def feature_readings(records: DataFrame) -> DataFrame:
    """Valid readings under the feature profile with ratio, delay and threshold label."""
    return cleaning.feature_readings(records)


def banded_feature_readings(records: DataFrame) -> DataFrame:
    """Feature readings that the ingest profile also keeps, with both labels side by side."""
    fr = cleaning.feature_readings(records).filter(F.col("currentSpeed") >= 0)
    return fr.withColumn(
        "bands_label", R.condition_by_bands("congestion_ratio", "roadClosure")
    ).withColumnRenamed("traffic_condition", "thresholds_label")


# Raw ingest in SQL: the message is parsed only when it is a JSON object, and
# each field is kept only when its JSON type matches (text "NaN" is a NaN double).
RAW_INGEST_SQL = """
WITH decoded AS (
  SELECT decode(key) AS message_key, decode(value) AS txt,
         topic, "partition", "offset", "timestamp"
  FROM flow_messages
), objects AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'
                 THEN txt::JSON END AS j
  FROM decoded
)
SELECT message_key,
  CASE WHEN json_type(j, '$.point') = 'VARCHAR' THEN json_extract_string(j, '$.point') END AS point,
  CASE WHEN json_type(j, '$.currentSpeed') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.currentSpeed') AS DOUBLE)
       WHEN json_type(j, '$.currentSpeed') = 'VARCHAR' AND json_extract_string(j, '$.currentSpeed') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS currentSpeed,
  CASE WHEN json_type(j, '$.freeFlowSpeed') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.freeFlowSpeed') AS DOUBLE)
       WHEN json_type(j, '$.freeFlowSpeed') = 'VARCHAR' AND json_extract_string(j, '$.freeFlowSpeed') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS freeFlowSpeed,
  CASE WHEN json_type(j, '$.currentTravelTime') IN ('BIGINT', 'UBIGINT')
        AND CAST(json_extract(j, '$.currentTravelTime') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
       THEN CAST(json_extract(j, '$.currentTravelTime') AS INTEGER) END AS currentTravelTime,
  CASE WHEN json_type(j, '$.freeFlowTravelTime') IN ('BIGINT', 'UBIGINT')
        AND CAST(json_extract(j, '$.freeFlowTravelTime') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
       THEN CAST(json_extract(j, '$.freeFlowTravelTime') AS INTEGER) END AS freeFlowTravelTime,
  CASE WHEN json_type(j, '$.confidence') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.confidence') AS DOUBLE)
       WHEN json_type(j, '$.confidence') = 'VARCHAR' AND json_extract_string(j, '$.confidence') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS confidence,
  CASE WHEN json_type(j, '$.roadClosure') = 'BOOLEAN' THEN CAST(json_extract(j, '$.roadClosure') AS BOOLEAN) END AS roadClosure,
  CASE WHEN json_type(j, '$.frc') = 'VARCHAR' THEN json_extract_string(j, '$.frc') END AS frc,
  topic, "partition", "offset", "timestamp"
FROM objects
"""

# Cleaning shared by both profiles: trimmed keys, defaults for missing values.
CLEANED_READINGS_SQL = f"""
WITH raw AS ({RAW_INGEST_SQL})
SELECT message_key,
  coalesce(trim(point, ' '), 'UNKNOWN') AS point,
  CASE WHEN currentSpeed IS NULL OR isnan(currentSpeed) THEN 0.0 ELSE currentSpeed END AS currentSpeed,
  CASE WHEN freeFlowSpeed IS NULL OR isnan(freeFlowSpeed) THEN 0.0 ELSE freeFlowSpeed END AS freeFlowSpeed,
  coalesce(currentTravelTime, 0) AS currentTravelTime,
  coalesce(freeFlowTravelTime, 0) AS freeFlowTravelTime,
  CASE WHEN confidence IS NULL OR isnan(confidence) THEN 0.0 ELSE confidence END AS confidence,
  coalesce(roadClosure, false) AS roadClosure,
  coalesce(upper(trim(frc, ' ')), 'UNKNOWN') AS frc,
  topic, "partition", "offset", "timestamp"
FROM raw
"""

FEATURE_READINGS_SQL = f"""
WITH cleaned AS ({CLEANED_READINGS_SQL})
SELECT *, "timestamp" AS event_time,
  currentSpeed / freeFlowSpeed AS congestion_ratio,
  currentTravelTime - freeFlowTravelTime AS delay_seconds,
  CASE WHEN roadClosure THEN 'CLOSED'
       WHEN currentSpeed / freeFlowSpeed < 0.3 THEN 'STAND STILL'
       WHEN currentSpeed / freeFlowSpeed < 0.6 THEN 'HEAVY'
       WHEN currentSpeed / freeFlowSpeed < 0.9 THEN 'MODERATE'
       ELSE 'FREE_FLOW' END AS traffic_condition
FROM cleaned
WHERE freeFlowSpeed > 0 AND freeFlowTravelTime > 0 AND confidence BETWEEN 0.0 AND 1.0
"""

# Label of the ingest profile for the same ratio and closure flag.
BANDS_LABEL_SQL = """
CASE WHEN roadClosure THEN 'CLOSED'
     WHEN congestion_ratio BETWEEN 0.20 AND 0.49 THEN 'MODERATE'
     WHEN congestion_ratio BETWEEN 0.50 AND 0.80 THEN 'HEAVY'
     WHEN congestion_ratio BETWEEN 0.81 AND 1.00 THEN 'STAND STILL'
     ELSE 'FREE_FLOW' END
"""


def with_feature_readings(query: str) -> str:
    """Prefix a query over ``fr`` with the feature readings as a common table expression."""
    return f"WITH fr AS ({FEATURE_READINGS_SQL})\n{query}"

