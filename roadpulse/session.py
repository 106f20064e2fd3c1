"""Session settings the jobs are tuned for.

The jobs do not change a caller's session; ``recommended_conf`` lists what a
deployment should set, and ``local_session`` applies it for local runs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Calendar parts are computed in UTC by the jobs; printing matches them.
    "spark.sql.session.timeZone": "UTC",
    # Runtime re-planning: coalesce small shuffle partitions, split skewed
    # join partitions and pick broadcast joins from measured sizes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Keys are parsed once per record; Arrow speeds up pandas conversions.
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (windows, de-duplication) lives in RocksDB off-heap,
    # so state larger than memory does not stall the executors.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # An API answer that repeats a key is still JSON; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "roadpulse"
) -> SparkSession:
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    builder = builder.config("spark.ui.showConsoleProgress", "false")
    return builder.getOrCreate()
