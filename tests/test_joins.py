"""Joins of readings to small derived tables give the same rows whether Spark broadcasts or shuffles."""

from __future__ import annotations

from roadpulse import jobs
from roadpulse.plans import anomalies
from tests.compare import normalize


def test_anomalies_do_not_depend_on_the_join_path(spark, sf001):
    valid = jobs.feature_readings(spark, sf001)
    broadcast = normalize(anomalies.speed_anomalies(spark, valid).toPandas())
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert normalize(anomalies.speed_anomalies(spark, valid).toPandas()) == broadcast
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
