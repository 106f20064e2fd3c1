"""Chunked per-point operators equal a plain whole-point computation.

Tiny chunks force runs, gaps and label changes to cross chunk boundaries.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from roadpulse import jobs
from roadpulse.operators import sequences as S
from roadpulse.plans import readings
from roadpulse.sources.tables import read_messages
from tests.compare import normalize


def _valid(spark, tables):
    return readings.feature_readings(read_messages(spark, tables))


def test_newest_before_across_chunks(spark, sf001):
    recs = read_messages(spark, sf001).select("topic", "partition", "offset", "timestamp")
    got = S.newest_before(recs, ["topic", "partition"], "offset", "timestamp", 37)
    w = Window.partitionBy("topic", "partition").orderBy("offset").rangeBetween(Window.unboundedPreceding, -1)
    want = recs.withColumn("newest_before", F.max("timestamp").over(w))
    assert normalize(got.toPandas()) == normalize(want.toPandas())
    assert jobs.late_readings(spark, sf001).count() > 0


@pytest.mark.parametrize("ranges", [1, 3, 64])
def test_distributed_dense_rank_equals_window_dense_rank(spark, ranges):
    # Made-up values with ties, NULLs and groups of very different sizes.
    rows = [(g, v) for g in range(4) for v in [5, 5, 3, None, 9, 9, 9, 1, 0, -2][: 3 + 2 * g]]
    rows += [(7, i % 13) for i in range(400)]
    df = spark.createDataFrame(rows, "g INT, v INT")
    got = S.dense_rank_desc(df, "g", "v", ranges=ranges)
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    want = df.withColumn("rank", F.dense_rank().over(w).cast("int"))
    assert normalize(got.select("g", "v", "rank").toPandas()) == normalize(want.toPandas())
    small = S.dense_rank_desc(df, "g", "v")
    assert normalize(small.select("g", "v", "rank").toPandas()) == normalize(want.toPandas())
