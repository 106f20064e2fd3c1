"""Batch scans of the landed tables.

Each table is one Parquet dataset ``<tables_dir>/<name>.parquet``. Scans
declare no schema inference work beyond the Parquet footer, and every job
selects only the columns it needs so the scan's ``ReadSchema`` stays narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FLOW_MESSAGES = "flow_messages"
FLOW_RESPONSES = "flow_responses"
MONITORED_POINTS = "monitored_points"
ROAD_LINKS = "road_links"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


# A spread input split is dealt to at most this many tasks.
SPREAD_PER_SPLIT = 32


def spread_small_scan(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Spread a scan over the task slots when it has fewer splits than slots.

    A topic export can land as a single large file with one row group, which
    Spark reads in one task, so the JSON decoding after it would run on one
    core. Such a scan is dealt round-robin to as many tasks as there are
    slots (at most ``SPREAD_PER_SPLIT`` per split, so a tiny input does not
    become thousands of tiny tasks on a large cluster) before decoding. A
    large input already has at least as many splits as the cluster has
    slots and is left as it is, so no shuffle is added there.
    """
    slots = spark.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if splits < slots:
        return df.repartition(min(slots, SPREAD_PER_SPLIT * max(splits, 1)))
    return df


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed readings topic: one row per delivered record, in arrival order."""
    return spread_small_scan(spark, read_table(spark, tables_dir, FLOW_MESSAGES))


def read_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collector's log of flow-segment API answers."""
    return read_table(spark, tables_dir, FLOW_RESPONSES)


def read_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The configured points, as listed (copies and padding included)."""
    return read_table(spark, tables_dir, MONITORED_POINTS)


def read_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The road network: one row per direction of travel between two junctions."""
    return read_table(spark, tables_dir, ROAD_LINKS)


def stream_table(spark: SparkSession, path: str, schema, pattern: str = "*") -> DataFrame:
    """Read new Parquet files of a table as they arrive; a file stream needs its schema declared."""
    return spark.readStream.schema(schema).option("pathGlobFilter", pattern).parquet(path)
