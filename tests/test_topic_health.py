"""Reports on the readings topic over rows built here."""

from __future__ import annotations

from roadpulse.plans import topic_health


def test_key_collisions_are_counted_in_as_many_tasks_as_asked_for(spark):
    rows = [
        ("a", 1, "p", 0, "t"),
        ("a", 1, "p", 0, "t"),  # a copy
        ("a", 1, "p", 1, "t"),
        ("a", 1, "p", 1, "u"),
        (None, 2, "p", 0, "t"),
        (None, 2, "p", 3, "t"),
        ("b", 1, "p", 0, "t"),
        ("b", 1, "p", 0, "t"),
    ]
    ingest = spark.createDataFrame(rows, "message_key string, offset long, point string, partition int, topic string")
    found = topic_health.dedup_key_collisions(ingest, 13)
    assert found.rdd.getNumPartitions() == 13
    assert {tuple(r) for r in found.collect()} == {("a", 1, "p", 3, 2), (None, 2, "p", 2, 2)}
