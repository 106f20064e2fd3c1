"""Properties that tie the jobs together: round trips and counts that must add up."""

from __future__ import annotations

import datetime as dt
import json
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadpulse import jobs

readings = st.fixed_dictionaries(
    {
        "point": st.text(min_size=0, max_size=12),
        "currentSpeed": st.floats(-5, 200, allow_nan=False),
        "freeFlowSpeed": st.floats(-5, 200, allow_nan=False),
        "currentTravelTime": st.integers(-10, 10_000),
        "freeFlowTravelTime": st.integers(-10, 10_000),
        "confidence": st.floats(-1, 2, allow_nan=False),
        "roadClosure": st.booleans(),
        "frc": st.sampled_from(["FRC0", "FRC3", "frc5", " FRC1 ", "UNKNOWN"]),
    }
)


def test_window_counts_add_up(spark, sf001):
    valid = jobs.feature_readings(spark, sf001).count()
    windows = jobs.window_features_batch(spark, sf001)
    assert windows.agg(F.sum("traffic_events_10min")).first()[0] == valid
    assert windows.filter("min_speed_10min > avg_speed_10min OR avg_speed_10min > max_speed_10min").count() == 0
    shares = jobs.condition_share_by_window(spark, sf001).groupBy("point", "window_start").agg(
        F.sum("readings").alias("n")
    )
    joined = shares.join(windows, ["point", "window_start"], "full")
    assert joined.filter("n IS NULL OR traffic_events_10min IS NULL OR n != traffic_events_10min").count() == 0
    assert jobs.speed_histogram(spark, sf001).agg(F.sum("readings")).first()[0] == valid


def test_every_answer_lands_in_one_output(spark, sf001):
    accepted = jobs.collect_flow_readings(spark, sf001).count()
    rejected = jobs.rejected_responses(spark, sf001).count()
    assert accepted + rejected == spark.read.parquet(f"{sf001}/flow_responses.parquet").count()


def test_backfills_over_covering_ranges_make_up_the_feature_readings(spark, sf001):
    records = spark.read.parquet(f"{sf001}/flow_messages.parquet")
    bounds = {r["partition"]: (r["lo"], r["hi"]) for r in records.groupBy("partition").agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi")).collect()}
    lower = {p: (lo, (lo + hi) // 2) for p, (lo, hi) in bounds.items()}
    upper = {p: ((lo + hi) // 2 + 1, hi) for p, (lo, hi) in bounds.items()}
    a = jobs.backfill_offset_range(spark, sf001, lower)
    b = jobs.backfill_offset_range(spark, sf001, upper)
    whole = jobs.feature_readings(spark, sf001)
    assert a.unionByName(b).exceptAll(whole).count() == 0
    assert whole.exceptAll(a.unionByName(b)).count() == 0
    assert jobs.backfill_offset_range(spark, sf001, {0: (5, 4)}).count() == 0
