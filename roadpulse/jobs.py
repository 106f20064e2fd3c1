"""Ready-to-run jobs: each takes a session and the folder of landed tables.

A job reads ``flow_messages``, ``flow_responses`` or ``monitored_points``
from ``tables_dir`` and returns a DataFrame; streaming jobs run to the end
of the available input, write their sink under the shared checkpoint
folder and return the committed result. The DataFrame-level building
blocks live in ``roadpulse.plans``, ``roadpulse.streaming`` and
``roadpulse.models`` for use in other pipelines.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.models import delay, forecast, levels, table
from roadpulse.operators import cleaning
from roadpulse.plans import (
    anomalies,
    episodes,
    network,
    points,
    readings,
    responses,
    store,
    summaries,
    topic_health,
    windows,
)
from roadpulse.schemas import MODEL_TABLE_SCHEMA, RESPONSE_SCHEMA, WINDOW_FEATURE_COLUMNS, WINDOW_FEATURE_SCHEMA
from roadpulse.sources.tables import (
    FLOW_MESSAGES,
    FLOW_RESPONSES,
    read_links,
    read_messages,
    read_points,
    read_responses,
    spread_small_scan,
    stream_table,
    table_path,
)
from roadpulse.sources.topic import KafkaTopic, TopicFiles, read_topic_stream
from roadpulse.streaming import queries, stateful
from roadpulse.workspace import exists, job_folder, materialize, run_folder


def _feature_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.feature_readings(read_messages(spark, tables_dir))


def raw_ingest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record as a flat reading row with its position."""
    return readings.raw_ingest(read_messages(spark, tables_dir))


def feature_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings under the feature profile, before aggregation."""
    return _feature_readings(spark, tables_dir)


def window_features_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10-minute per-point features over the whole topic, open windows included."""
    return windows.window_features(_feature_readings(spark, tables_dir))


def condition_share_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per threshold label for each point and 10-minute window."""
    return windows.condition_share_by_window(_feature_readings(spark, tables_dir))


def sliding_window_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-point means over 10-minute windows sliding every 5 minutes."""
    return windows.sliding_window_features(_feature_readings(spark, tables_dir))


def network_congestion_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points reporting and congested in every 10-minute window."""
    return windows.network_congestion_timeline(_feature_readings(spark, tables_dir))


def top_delay_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten windows with the highest mean delay on each day."""
    return windows.top_delay_windows(window_features_batch(spark, tables_dir))


def daily_point_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each point's day: readings, mean speed and ratio, mean and total delay, closures."""
    return summaries.daily_point_summary(_feature_readings(spark, tables_dir))


def hourly_congestion_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each point's typical day by UTC hour."""
    return summaries.hourly_congestion_profile(_feature_readings(spark, tables_dir))


def peak_hour_by_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each point's most congested hour of day."""
    return summaries.peak_hour_by_point(hourly_congestion_profile(spark, tables_dir))


def weekday_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network-wide congestion by day of week and hour."""
    return summaries.weekday_hour_profile(_feature_readings(spark, tables_dir))


def frc_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed, congestion and delay per road class."""
    return summaries.frc_summary(_feature_readings(spark, tables_dir))


def speed_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid speeds per point in 5 mph bins."""
    return summaries.speed_histogram(_feature_readings(spark, tables_dir))


def point_delay_rank_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points ranked by total delay each day."""
    daily = materialize(spark, daily_point_summary(spark, tables_dir), "daily_summary")
    return summaries.point_delay_rank_daily(daily)


def travel_time_index_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each point's daily travel time index, overall and at peak hours."""
    return summaries.travel_time_index_daily(_feature_readings(spark, tables_dir))


def window_feature_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily features by point, by road class and overall."""
    return summaries.window_feature_rollup(_feature_readings(spark, tables_dir))


def distinct_points_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reporting points per hour."""
    return summaries.distinct_points_per_hour(_feature_readings(spark, tables_dir))


def speed_percentiles_by_point_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 85th and 95th percentile speeds per point and day."""
    return summaries.speed_percentiles_by_point_day(_feature_readings(spark, tables_dir))


def condition_label_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the banded ingest label and the threshold feature label compare."""
    both = readings.banded_feature_readings(read_messages(spark, tables_dir))
    return summaries.condition_label_disagreements(both)


def point_attribute_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points whose static attributes disagree across readings."""
    return summaries.point_attribute_drift(_feature_readings(spark, tables_dir))


def latest_point_status_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each point's latest valid reading over the whole topic."""
    return summaries.latest_point_status(_feature_readings(spark, tables_dir))


def configured_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct configured points after trimming, with their entry count."""
    return points.configured_points(read_points(spark, tables_dir))


def point_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every configured point with its valid readings and first and last time seen."""
    configured = points.configured_points(read_points(spark, tables_dir))
    return points.point_coverage(configured, _feature_readings(spark, tables_dir))


def unknown_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points that send valid readings but are not configured."""
    configured = points.configured_points(read_points(spark, tables_dir))
    return points.unknown_points(configured, _feature_readings(spark, tables_dir))


def point_day_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per configured point and day, the share of 10-minute windows with a valid reading."""
    configured = points.configured_points(read_points(spark, tables_dir))
    return points.point_day_availability(configured, _feature_readings(spark, tables_dir))


def topic_partition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset range, gaps and event-time range of each topic partition."""
    return topic_health.topic_partition_summary(read_messages(spark, tables_dir))


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redelivered copies and re-sent payloads per partition."""
    return topic_health.duplicate_delivery_report(read_messages(spark, tables_dir))


def key_point_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record keys that differ from the payload point."""
    return topic_health.key_point_mismatch(readings.raw_ingest(read_messages(spark, tables_dir)))


def dedup_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records that the clean ingest de-duplication would merge."""
    records = read_messages(spark, tables_dir)
    tasks = 1 + records.count() // topic_health.RECORDS_PER_TASK
    return topic_health.dedup_key_collisions(cleaning.ingest_readings(records), tasks)


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records more than 10 minutes behind the newest earlier record of their partition."""
    return topic_health.late_readings(read_messages(spark, tables_dir))


def message_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records by fate under both validation profiles, per point and day."""
    return topic_health.message_quality_report(readings.raw_ingest(read_messages(spark, tables_dir)))


def condition_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of a point's threshold label between consecutive readings."""
    return episodes.condition_transitions(_feature_readings(spark, tables_dir))


def closure_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive closed readings per point."""
    return episodes.closure_episodes(_feature_readings(spark, tables_dir))


def congestion_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of heavy, stand-still or closed readings per point."""
    return episodes.congestion_episodes(_feature_readings(spark, tables_dir))


def reading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting gaps longer than 30 minutes per point."""
    return episodes.reading_gaps(_feature_readings(spark, tables_dir))


def fastest_routes(spark: SparkSession, tables_dir: str, start: int | None = None) -> DataFrame:
    """Least travel time from one junction to all others, on free roads and in peak hours."""
    return network.fastest_routes(read_links(spark, tables_dir), _feature_readings(spark, tables_dir), start)


def closure_impact(spark: SparkSession, tables_dir: str, start: int | None = None) -> DataFrame:
    """Junctions cut off and time lost when each point that was ever closed is closed."""
    return network.closure_impact(read_links(spark, tables_dir), _feature_readings(spark, tables_dir), start)


def road_network_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank of every junction by the traffic that passes it, and the network it belongs to."""
    return network.junction_ranks(read_links(spark, tables_dir), _feature_readings(spark, tables_dir))


def congestion_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jams that span adjoining points, in every 10-minute window."""
    return network.congestion_areas(read_links(spark, tables_dir), _feature_readings(spark, tables_dir))


def congestion_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often congestion at a point is followed by congestion just upstream."""
    return network.congestion_spread(read_links(spark, tables_dir), congestion_episodes(spark, tables_dir))


def collect_flow_readings(
    spark: SparkSession,
    tables_dir: str,
    topic: KafkaTopic | None = None,
    publish: Callable[[DataFrame, KafkaTopic], None] = responses.publish_messages,
) -> DataFrame:
    """Accepted API answers as topic messages keyed by point; published when a ``topic`` is given.

    Rejected answers are kept next to the messages, in the run's folder.
    """
    folder = run_folder(spark, "collected")
    return responses.collect(spark, read_responses(spark, tables_dir), folder, topic, publish)


def rejected_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API answers that cannot become messages, with the reason."""
    return responses.rejected_responses(read_responses(spark, tables_dir))


def response_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted API answers as typed reading columns."""
    return responses.response_readings(read_responses(spark, tables_dir))


def response_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API health per point and day."""
    return responses.response_status_summary(read_responses(spark, tables_dir))


def model_table_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the model table of ``tables_dir`` is kept; a changed topic has another path."""
    meta = [F.col(f"_metadata.{c}") for c in ("file_path", "file_size", "file_modification_time")]
    files = spark.read.parquet(table_path(tables_dir, FLOW_MESSAGES)).select(*meta).distinct()
    state = files.agg(F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()[0]
    return job_folder(spark, "tables", f"model_table-{_digest(tables_dir)}-{_digest(str(state))}")


def build_model_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delay-model table: one row per valid reading with trailing means and the label.

    It is written once for each state of the topic; training and scoring read the same table.
    """
    path = model_table_path(spark, tables_dir)
    if not exists(spark, f"{path}/_SUCCESS"):
        table.build_model_table(_feature_readings(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.schema(MODEL_TABLE_SCHEMA).parquet(path)


def _complete_model_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table.complete_rows(build_model_table(spark, tables_dir))


def _digest(tables_dir: str) -> str:
    return hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]


def model_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the delay model trained on ``tables_dir`` is saved, under the shared folder."""
    return job_folder(spark, "models", f"delay_gbt-{_digest(tables_dir)}")


def _train_and_save(spark: SparkSession, tables_dir: str) -> tuple[PipelineModel, DataFrame]:
    rows = _complete_model_rows(spark, tables_dir)
    model = delay.train(rows)
    delay.save(model, model_path(spark, tables_dir))
    return model, rows


def stored_delay_model(spark: SparkSession, path: str, model_table: str) -> PipelineModel:
    """The delay model saved at ``path``; when there is none, it is trained on the table and saved."""
    if not exists(spark, path):
        rows = spark.read.schema(MODEL_TABLE_SCHEMA).parquet(model_table)
        delay.save(delay.train(table.complete_rows(rows)), path)
    return delay.load(path)  # an error here must not replace the model


def _saved_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The saved model for ``tables_dir``; trained and saved first when there is none yet."""
    build_model_table(spark, tables_dir)
    return stored_delay_model(spark, model_path(spark, tables_dir), model_table_path(spark, tables_dir))


def train_delay_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the delay model; return each training row with its in-sample prediction."""
    model, rows = _train_and_save(spark, tables_dir)
    return delay.predict_table(model, rows).select("point", "event_time", "delay_seconds", "prediction")


def score_delay_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted delay of every complete model-table row, with the saved model."""
    model = _saved_model(spark, tables_dir)
    scored = delay.predict_table(model, _complete_model_rows(spark, tables_dir))
    return scored.select("point", "event_time", "prediction")


def evaluate_delay_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train before a cutoff, score after it, and compare with a constant baseline."""
    return delay.evaluate_after_cutoff(spread_small_scan(spark, _complete_model_rows(spark, tables_dir)))


def delay_model_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of split gain of each of the seven model inputs."""
    return delay.feature_importance(spark, _saved_model(spark, tables_dir))


def prediction_error_by_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-sample error of the delay model broken down by point."""
    model = _saved_model(spark, tables_dir)
    return delay.error_by_point(delay.predict_table(model, _complete_model_rows(spark, tables_dir)))


def current_delay_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted current delay of each point from its latest complete model-table row."""
    model = _saved_model(spark, tables_dir)
    latest = table.latest_complete_rows(_complete_model_rows(spark, tables_dir))
    return delay.predict(model, latest).select("point", "event_time", "delay_seconds", "prediction")


def hourly_delay_forecast(
    spark: SparkSession, tables_dir: str, cutoff: dt.datetime | None = None
) -> DataFrame:
    """Actual and forecast mean delay of each point and hour, from what is known before the hour."""
    return forecast.hourly_delay_forecast(_feature_readings(spark, tables_dir), cutoff)


def congestion_level_forecast(
    spark: SparkSession, tables_dir: str, cutoff: dt.datetime | None = None
) -> DataFrame:
    """Chance of each congestion level of each point, half an hour ahead, and the level that came."""
    return levels.congestion_level_forecast(_feature_readings(spark, tables_dir), cutoff)


# Streaming jobs. Each run gets its own folder under the shared checkpoint
# folder for its checkpoint and sink; the ``run_*`` functions take a folder
# so that a caller can stop a job and resume it on the same checkpoint.


def table_files(spark: SparkSession, tables_dir: str, name: str) -> TopicFiles:
    """The landed table ``name`` of ``tables_dir`` as the source of a file stream.

    The table may be a single Parquet file or a folder of part files; a file
    stream reads folders, so a single file is read from its parent folder,
    selected by name.
    """
    path = table_path(tables_dir, name)
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return TopicFiles(tables_dir, pattern=f"{name}.parquet")
    return TopicFiles(path, pattern="*.parquet")


def topic_files(spark: SparkSession, tables_dir: str) -> TopicFiles:
    """The landed readings topic of ``tables_dir`` as a file-backed topic source."""
    return table_files(spark, tables_dir, FLOW_MESSAGES)


def _topic(spark: SparkSession, source: TopicFiles | KafkaTopic) -> DataFrame:
    return read_topic_stream(spark, source)


def _landed_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic_stream(spark, topic_files(spark, tables_dir))


def run_window_features(
    spark: SparkSession, source: TopicFiles | KafkaTopic, folder: str, available_now: bool = True
) -> StreamingQuery:
    """Append closed 10-minute windows to ``folder/table``.

    Offsets and window state are kept in ``folder/checkpoint``, so a stopped
    job resumes where it left off without emitting a window twice.
    """
    stream = queries.window_features_stream(_topic(spark, source))
    sink = queries.Sink("parquet", f"{folder}/table", f"{folder}/checkpoint")
    if available_now:
        return queries.run_to_end(stream, sink)
    return queries.run(stream, sink, trigger=queries.FEATURE_TRIGGER)


def read_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The window feature table: what the stream's sink log committed, with backfilled windows in place."""
    appended = spark.read.schema(WINDOW_FEATURE_SCHEMA).parquet(f"{folder}/table")
    return store.with_corrections(spark, appended, f"{folder}/backfilled")


def run_clean_ingest(
    spark: SparkSession,
    source: TopicFiles | KafkaTopic,
    folder: str,
    available_now: bool = True,
    to_console: bool = False,
) -> StreamingQuery:
    """Clean ingest to ``folder/table`` (or, untruncated, to the console).

    Offsets and de-duplication state are kept in ``folder/checkpoint`` either
    way, so a restart neither re-emits a kept row nor skips a record.
    """
    stream = queries.clean_ingest_stream(_topic(spark, source))
    if to_console:
        sink = queries.Sink("console", None, f"{folder}/checkpoint", (("truncate", "false"),))
    else:
        sink = queries.Sink("parquet", f"{folder}/table", f"{folder}/checkpoint")
    if available_now:
        return queries.run_to_end(stream, sink)
    return queries.run(stream, sink)


def run_raw_ingest(spark: SparkSession, source: TopicFiles | KafkaTopic) -> StreamingQuery:
    """Print every record, decoded and untruncated, from the earliest offset.

    Each start gets a fresh checkpoint folder in the shared folder, so a
    restart reads the topic from the start again, as the raw view should.
    """
    sink = queries.console()
    fresh = queries.Sink(sink.format, None, f"{run_folder(spark, 'raw_ingest')}/checkpoint", sink.options)
    return queries.run(queries.raw_ingest_stream(_topic(spark, source)), fresh)


def read_clean_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/table")


def window_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into the window feature table; return the windows appended."""
    folder = run_folder(spark, "window_features")
    run_window_features(spark, topic_files(spark, tables_dir), folder)
    return read_feature_table(spark, folder)


def feature_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read back, in one batch, the feature table the window stream committed."""
    return window_features(spark, tables_dir)


def clean_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic through cleaning, validation and de-duplication."""
    folder = run_folder(spark, "clean_ingest")
    run_clean_ingest(spark, topic_files(spark, tables_dir), folder)
    return read_clean_ingest(spark, folder)


def raw_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream every topic record from the earliest offset as a flat reading row.

    Each run uses a fresh checkpoint, so a restart reads from the start again.
    """
    folder = run_folder(spark, "raw_ingest")
    stream = queries.raw_ingest_stream(_landed_topic(spark, tables_dir))
    queries.run_to_end(stream, queries.Sink("parquet", f"{folder}/table", f"{folder}/checkpoint"))
    return spark.read.parquet(f"{folder}/table")


def dedup_redeliveries_bounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records with redelivered copies removed within a 10-minute event-time bound."""
    folder = run_folder(spark, "dedup_redeliveries_bounded")
    stream = queries.dedup_redeliveries_bounded_stream(_landed_topic(spark, tables_dir))
    queries.run_to_end(stream, queries.Sink("parquet", f"{folder}/table", f"{folder}/checkpoint"))
    return spark.read.parquet(f"{folder}/table")


def _last_batch(query: StreamingQuery) -> int:
    progress = query.lastProgress
    return -1 if progress is None else int(progress["batchId"])


def latest_point_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep each point's latest valid reading up to date as readings stream in."""
    folder = run_folder(spark, "latest_point_status")
    handler = stateful.latest_status_handler(spark, folder)
    q = stateful.run_batches(
        _landed_topic(spark, tables_dir), handler, f"{folder}/checkpoint", available_now=True
    )
    q.awaitTermination()
    return stateful.read_status(spark, folder, _last_batch(q))


def congestion_alert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts when a point turns stand-still or closed.

    Each point's last label is kept across micro-batches.
    """
    folder = run_folder(spark, "congestion_alert_stream")
    handler = stateful.congestion_alert_handler(spark, folder)
    q = stateful.run_batches(
        _landed_topic(spark, tables_dir), handler, f"{folder}/checkpoint", available_now=True
    )
    q.awaitTermination()
    if _last_batch(q) < 0:
        return spark.createDataFrame([], stateful.ALERT_SCHEMA)
    return stateful.read_alerts(spark, folder)


def silent_point_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for points that have sent no valid reading for 30 minutes."""
    folder = run_folder(spark, "silent_point_alerts")
    handler = stateful.silent_point_handler(spark, folder)
    q = stateful.run_batches(
        _landed_topic(spark, tables_dir), handler, f"{folder}/checkpoint", available_now=True
    )
    q.awaitTermination()
    if _last_batch(q) < 0:
        return spark.createDataFrame([], stateful.SILENCE_SCHEMA)
    return stateful.read_silences(spark, folder)


def run_unpublished_answers(
    spark: SparkSession, answers: DataFrame, topic: DataFrame, folder: str, available_now: bool = True
) -> StreamingQuery:
    """Report API answers that never reached the topic to ``folder/table``, from both as streams.

    What may still be matched is kept in ``folder/checkpoint``, so a restart reports no
    answer again and misses none.
    """
    stream = queries.unpublished_answers_stream(answers, topic)
    sink = queries.Sink("parquet", f"{folder}/table", f"{folder}/checkpoint")
    return queries.run_to_end(stream, sink) if available_now else queries.run(stream, sink)


def unpublished_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted API answers without a message for their point within 10 minutes."""
    folder = run_folder(spark, "unpublished_answers")
    source = table_files(spark, tables_dir, FLOW_RESPONSES)
    answers = stream_table(spark, source.folder, RESPONSE_SCHEMA, source.pattern)
    run_unpublished_answers(spark, answers, _landed_topic(spark, tables_dir), folder)
    return spark.read.schema("point STRING, fetched_at TIMESTAMP").parquet(f"{folder}/table")


def model_table_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the model table incrementally from the readings stream."""
    folder = run_folder(spark, "model_table_stream")
    handler = stateful.model_table_handler(spark, folder)
    q = stateful.run_batches(
        _landed_topic(spark, tables_dir), handler, f"{folder}/checkpoint", available_now=True
    )
    q.awaitTermination()
    if _last_batch(q) < 0:
        return spark.createDataFrame([], MODEL_TABLE_SCHEMA)
    return stateful.read_model_table(spark, folder)


def run_delay_scores(
    spark: SparkSession,
    model_table: str,
    model: PipelineModel,
    folder: str,
    available_now: bool = True,
    to_console: bool = False,
    columns: tuple[str, ...] = ("point", "event_time", "prediction"),
) -> StreamingQuery:
    """Score rows of the model table at path ``model_table`` as they are appended.

    Their ``columns``, predictions among them, go to ``folder/table`` or to the console. With ``available_now`` off the
    query keeps running. Either way a restart goes on from ``folder/checkpoint``.
    """
    rows = stream_table(spark, model_table, MODEL_TABLE_SCHEMA)
    scored = delay.predict(model, table.complete_rows(rows)).select(*columns)
    if to_console:
        sink = queries.Sink("console", None, f"{folder}/checkpoint", (("truncate", "false"),))
    else:
        sink = queries.Sink("parquet", f"{folder}/table", f"{folder}/checkpoint")
    return queries.run_to_end(scored, sink) if available_now else queries.run(scored, sink)


def score_delay_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the model table as a stream with the saved model, loaded once at start."""
    build_model_table(spark, tables_dir)
    # A fresh checkpoint per run: a restart scores from the start.
    folder = run_folder(spark, "score_delay_stream")
    run_delay_scores(spark, model_table_path(spark, tables_dir), _saved_model(spark, tables_dir), folder)
    return spark.read.parquet(f"{folder}/table")


def parsed_readings_path(spark: SparkSession, tables_dir: str) -> str:
    """The day-partitioned table of parsed readings kept for ``tables_dir``."""
    return job_folder(spark, "tables", f"parsed_readings-{_digest(tables_dir)}")


def store_parsed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the parsed, cleaned readings once into a day-partitioned table and read it back."""
    path = parsed_readings_path(spark, tables_dir)
    store.write_parsed_readings(_feature_readings(spark, tables_dir), path)
    return store.read_parsed_readings(spark, path)


def backfill_offset_range(
    spark: SparkSession, tables_dir: str, ranges: dict[int, tuple[int, int]] | None = None
) -> DataFrame:
    """Re-ingest inclusive offset ranges per partition into the stored readings table.

    Only the requested offsets are read (the ranges reach the Parquet scan as
    filters; on a live topic ``read_topic_range`` reads them from Kafka).
    Their feature readings are merged into the same day-partitioned table
    that ``store_parsed_readings`` writes, replacing those offsets, so a
    rerun never doubles rows. Returns the backfilled readings. Without
    ``ranges`` every partition's whole offset range is taken.
    """
    records = read_messages(spark, tables_dir)
    if ranges is None:
        ranges = store.full_offset_ranges(records)
    backfill = readings.feature_readings(store.offset_range(records, ranges))
    store.merge_offset_ranges(spark, backfill, parsed_readings_path(spark, tables_dir), ranges)
    return backfill


def backfill_windows(
    spark: SparkSession,
    tables_dir: str,
    ranges: dict[int, tuple[int, int]] | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Recompute the closed windows that inclusive offset ranges touch, and replace them.

    ``folder`` is that of a ``run_window_features`` job; without it the window stream
    runs first, into a new one. Windows come from all of their readings, inside the
    ranges or not. Those that end within 10 minutes of the latest reading are left to
    the live job. ``read_feature_table`` then shows each point and window once.
    Returns the recomputed windows. Without ``ranges`` the later half of every
    partition's offsets is taken.
    """
    if folder is None:
        folder = run_folder(spark, "backfill_windows")
        run_window_features(spark, topic_files(spark, tables_dir), folder)
    records = read_messages(spark, tables_dir)
    if ranges is None:
        ranges = store.later_half(store.full_offset_ranges(records))
    touches = store.in_offset_ranges(ranges)
    found = windows.touched_window_features(readings.feature_readings(records), touches)
    found = materialize(spark, found, "touched_windows")
    latest = found.agg(F.max(F.unix_micros("last_event"))).first()[0] or 0
    closed = F.unix_micros("window_end") <= latest - 10 * 60 * 1_000_000
    recomputed = found.filter(F.col("touched") & closed).select(*WINDOW_FEATURE_COLUMNS)
    store.merge_windows(spark, recomputed, f"{folder}/backfilled")
    return recomputed


def speed_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings at least three deviations slower than their point's usual speed at that hour."""
    return anomalies.speed_anomalies(spark, _feature_readings(spark, tables_dir))
