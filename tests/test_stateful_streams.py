"""Streams that carry per-point state across micro-batches, fed one file per batch.

The topic files are cut from the regular test table by event day, so the
batches arrive in event-time order.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from roadpulse import jobs
from roadpulse.functions.time import utc_date
from roadpulse.streaming import stateful
from tests.compare import normalize


def _land_by_day(spark, tables, folder, reverse=False):
    records = spark.read.parquet(f"{tables}/flow_messages.parquet")
    days = sorted((r[0] for r in records.select(utc_date("timestamp")).distinct().collect()), reverse=reverse)
    for i, day in enumerate(days):
        part = records.filter(utc_date("timestamp") == F.lit(day))
        part.coalesce(1).write.parquet(f"{folder}/day-{i:02d}")


def _run(spark, source_folder, handler_factory, folder):
    # One landed folder per batch: read the day folders in order as separate triggers.
    handler = handler_factory(spark, folder)
    stream = spark.readStream.schema(
        spark.read.parquet(f"{source_folder}/day-00").schema
    ).option("maxFilesPerTrigger", 1).parquet(f"{source_folder}/day-*")
    q = stateful.run_batches(stream, handler, f"{folder}/checkpoint", available_now=True)
    q.awaitTermination()
    return q


def test_incremental_model_table_equals_batch_for_in_order_arrival(spark, sf001, scratch):
    _land_by_day(spark, sf001, f"{scratch}/topic")
    q = _run(spark, f"{scratch}/topic", stateful.model_table_handler, f"{scratch}/job")
    assert q.lastProgress["batchId"] >= 6
    got = stateful.read_model_table(spark, f"{scratch}/job")
    want = jobs.build_model_table(spark, sf001)
    assert normalize(got.toPandas()) == normalize(want.toPandas())


def test_status_upsert_does_not_depend_on_arrival_order(spark, sf001, scratch):
    _land_by_day(spark, sf001, f"{scratch}/topic", reverse=True)
    q = _run(spark, f"{scratch}/topic", stateful.latest_status_handler, f"{scratch}/job")
    got = stateful.read_status(spark, f"{scratch}/job", q.lastProgress["batchId"])
    want = jobs.latest_point_status(spark, sf001)
    assert normalize(got.toPandas()) == normalize(want.toPandas())


def test_each_silence_is_alerted_once_across_batches_and_restarts(spark, sf001, scratch):
    _land_by_day(spark, sf001, f"{scratch}/topic")
    schema = spark.read.parquet(f"{scratch}/topic/day-00").schema
    for days in ("day-0[0-3]", "day-*"):  # the second run goes on where the first one stopped
        handler = stateful.silent_point_handler(spark, f"{scratch}/job")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/topic/{days}")
        stateful.run_batches(stream, handler, f"{scratch}/job/checkpoint", available_now=True).awaitTermination()
    got = stateful.read_silences(spark, f"{scratch}/job")
    assert got.count() > 0
    assert normalize(got.toPandas()) == normalize(jobs.silent_point_alerts(spark, sf001).toPandas())


def test_unpublished_answers_over_several_batches(spark, sf001, scratch):
    responses = spark.read.parquet(f"{sf001}/flow_responses.parquet")
    records = spark.read.parquet(f"{sf001}/flow_messages.parquet")
    days = sorted(r[0] for r in responses.select(utc_date("fetched_at")).distinct().collect())
    for day in days:  # one run a day, each on the same checkpoint
        for rows, at, name in ((responses, "fetched_at", "answers"), (records, "timestamp", "topic")):
            rows.where(utc_date(at) == F.lit(day)).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
        streams = (spark.readStream.schema(t.schema).parquet(f"{scratch}/{n}") for t, n in ((responses, "answers"), (records, "topic")))
        jobs.run_unpublished_answers(spark, *streams, f"{scratch}/job")
    got = normalize(spark.read.parquet(f"{scratch}/job/table").toPandas())
    want = normalize(jobs.unpublished_answers(spark, sf001).toPandas())
    last = max(row[1] for row in want)
    # Each day's end waits for the next day; readings from clocks ahead land there too.
    assert len(got) == len(set(got)) + len(want) - len(set(want))
    assert len(set(want) - set(got)) <= 0.01 * len(want), last
