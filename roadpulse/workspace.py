"""Where jobs keep stream checkpoints, sink tables, models and lineage cuts.

Everything goes under the cluster's shared checkpoint folder, named by
``spark.checkpoint.dir``, so that state and outputs survive the loss of
any executor and are visible to every node. A job never falls back to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every node can reach"
        )
    return root.rstrip("/")


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A stable folder for one job's state or output, for runs that must resume."""
    return "/".join([shared_root(spark), "roadpulse", *parts])


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; nothing else writes there."""
    return job_folder(spark, "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in whatever store it names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, cutting its lineage.

    A lost executor then recomputes from the written files rather than from
    the source scan, and reuses of the result do not re-run the plan.
    """
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
