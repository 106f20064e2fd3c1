"""Written tables: committed-only reads of the feature table, idempotent reruns of stored readings."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from roadpulse import jobs
from roadpulse.plans import readings, store
from tests.compare import normalize


def test_feature_table_reads_only_committed_files(spark, sf001, scratch):
    folder = f"{scratch}/job"
    jobs.run_window_features(spark, jobs.topic_files(spark, sf001), folder)
    committed = jobs.read_feature_table(spark, folder).count()
    # A stray data file, as a failed task attempt could leave, is not in the sink log.
    some_file = next(f for f in os.listdir(f"{folder}/table") if f.endswith(".parquet"))
    shutil.copy(f"{folder}/table/{some_file}", f"{folder}/table/part-stray-attempt.parquet")
    assert jobs.read_feature_table(spark, folder).count() == committed
    keys = jobs.read_feature_table(spark, folder).select("point", "window_start")
    assert keys.count() == keys.distinct().count()


def test_stored_readings_rerun_replaces_days(spark, sf001, scratch):
    path = f"{scratch}/readings"
    valid = jobs.feature_readings(spark, sf001)
    store.write_parsed_readings(valid, path)
    store.write_parsed_readings(valid, path)
    back = store.read_parsed_readings(spark, path)
    assert back.count() == valid.count()
    # Rewriting one day leaves the other days as they were.
    first_day = back.agg(F.min("day")).first()[0]
    store.write_parsed_readings(valid.filter(F.to_date("event_time") == F.lit(first_day)), path)
    assert store.read_parsed_readings(spark, path).count() == valid.count()
    assert set(os.listdir(path)) >= {f"day={first_day}"}


def test_backfill_merges_into_stored_readings_without_doubling(spark, sf001, scratch):
    path = f"{scratch}/readings"
    records = spark.read.parquet(f"{sf001}/flow_messages.parquet")
    valid = jobs.feature_readings(spark, sf001)
    lo, hi = records.filter("partition = 3").agg(F.min("offset"), F.max("offset")).first()
    outage = {3: (lo + (hi - lo) // 3, lo + 2 * (hi - lo) // 3)}
    missing = store.offset_range(records, outage)
    # The stored table lacks the outage's offsets, as if ingest had been down.
    before_outage = valid.join(missing.select("partition", "offset"), ["partition", "offset"], "left_anti")
    store.write_parsed_readings(before_outage, path)
    assert store.read_parsed_readings(spark, path).count() < valid.count()
    backfill = readings.feature_readings(store.offset_range(records, outage))
    for _ in range(2):
        store.merge_offset_ranges(spark, backfill, path, outage)
        back = store.read_parsed_readings(spark, path).drop("day")
        assert back.exceptAll(valid).count() == 0 and valid.exceptAll(back).count() == 0


def test_stream_jobs_read_a_table_stored_as_a_folder_of_files(spark, sf001, scratch):
    # The same topic records, landed as a folder of part files instead of one file.
    tables = f"{scratch}/tables"
    spark.read.parquet(f"{sf001}/flow_messages.parquet").repartition(3).write.parquet(
        f"{tables}/flow_messages.parquet"
    )
    assert len(spark.read.parquet(f"{tables}/flow_messages.parquet").inputFiles()) == 3
    from_folder = jobs.window_features(spark, tables)
    from_file = jobs.window_features(spark, sf001)
    # Means of ratios may differ in the last bits with the summation order.
    assert normalize(from_folder.toPandas()) == normalize(from_file.toPandas())
