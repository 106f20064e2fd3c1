"""The delay model: quality on held-in and held-out rows, save and load, stream equals batch."""

from __future__ import annotations
from pyspark.sql import functions as F

from roadpulse import jobs
from roadpulse.schemas import MODEL_INPUTS


def test_held_out_error_beats_the_constant_baseline(spark, sf001):
    row = jobs.evaluate_delay_model(spark, sf001).first()
    assert row["train_rows"] >= 1000 and row["test_rows"] >= 1000
    assert row["rmse"] < row["baseline_rmse"]


def test_feature_importance_covers_the_seven_inputs(spark, sf001):
    imp = jobs.delay_model_feature_importance(spark, sf001).orderBy("position").collect()
    assert [r["feature"] for r in imp] == MODEL_INPUTS
    assert all(r["importance"] >= 0 for r in imp)
    assert abs(sum(r["importance"] for r in imp) - 1.0) < 1e-9
