"""Backfills replace what they touch, once, and leave the rest as it is."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadpulse import jobs
from roadpulse.plans import readings, store
from roadpulse.sources.tables import read_messages
from tests.compare import normalize


def test_backfilled_windows_replace_those_of_the_stream(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    jobs.run_window_features(spark, jobs.topic_files(spark, tables), scratch)
    before = jobs.read_feature_table(spark, scratch).toPandas()
    ranges = store.full_offset_ranges(read_messages(spark, tables))
    later = normalize(jobs.backfill_windows(spark, tables, folder=scratch).toPandas())
    assert 0 < len(later)
    for _ in range(2):
        closed = jobs.backfill_windows(spark, tables, ranges, scratch)
        table = jobs.read_feature_table(spark, scratch)
        assert table.groupBy("point", "window_start").count().filter("count > 1").count() == 0
        # Ranges over all offsets give every closed window, also those that came too late for the stream.
        assert closed.count() >= len(later)
        assert closed.join(table, ["point", "window_start"], "left_anti").count() == 0
    assert table.count() >= len(before)
    latest = jobs.feature_readings(spark, tables).agg(F.max("event_time").alias("latest"))
    want = jobs.window_features_batch(spark, tables).join(latest).filter("window_end <= latest - INTERVAL 10 MINUTES")
    assert normalize(closed.toPandas()) == normalize(want.drop("latest").toPandas())


def test_stored_readings_that_are_no_longer_valid_go_with_their_day(spark, data_root, scratch):
    valid = readings.feature_readings(read_messages(spark, f"{data_root}/sf0.001"))
    path = f"{scratch}/readings"
    store.write_parsed_readings(valid, path)
    stored = store.read_parsed_readings(spark, path)
    first_day = stored.agg(F.min("day")).first()[0]
    everything = store.full_offset_ranges(stored)
    # The backfill finds no valid reading on the first day any more.
    backfill = valid.filter(F.to_date("event_time") > F.lit(first_day))
    for _ in range(2):
        store.merge_offset_ranges(spark, backfill, path, everything)
        again = store.read_parsed_readings(spark, path)
        assert again.count() == backfill.count()
        assert again.filter(F.col("event_time").isNull()).count() == 0
