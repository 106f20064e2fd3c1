"""Streams that keep per-point state in small tables between micro-batches.

Each micro-batch is processed as an ordinary DataFrame job in
``foreachBatch``, so the same skew-safe batch operators apply to it, and the
state a job carries (each point's latest reading, each point's last label,
recent readings for trailing means) is a table in the job's folder:

* state alternates between two snapshot slots: batch ``n`` reads the slot
  batch ``n - 1`` wrote and overwrites the other one. Only the last,
  uncommitted batch is ever replayed, and its input slot is intact, so a
  replay recomputes the same state; the state never grows with the number
  of batches;
* each batch writes its output to its own folder, which a replay overwrites,
  so a restart after a failure never doubles rows.

Batch ids come from the stream's checkpoint, so a job folder belongs to one
checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.time import MICROS_PER_HOUR, MICROS_PER_MINUTE, floor_micros
from roadpulse.models import table as model_table
from roadpulse.operators import cleaning
from roadpulse.operators import sequences as S
from roadpulse.plans import episodes
from roadpulse.schemas import MODEL_TABLE_SCHEMA

STATUS_COLUMNS = [
    "point",
    "event_time",
    "partition",
    "offset",
    "currentSpeed",
    "congestion_ratio",
    "delay_seconds",
    "roadClosure",
    "traffic_condition",
]
STATUS_SCHEMA = T.StructType(
    [
        T.StructField("point", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("currentSpeed", T.DoubleType()),
        T.StructField("congestion_ratio", T.DoubleType()),
        T.StructField("delay_seconds", T.IntegerType()),
        T.StructField("roadClosure", T.BooleanType()),
        T.StructField("traffic_condition", T.StringType()),
    ]
)
LABEL_STATE_SCHEMA = T.StructType(
    [
        T.StructField("point", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("traffic_condition", T.StringType()),
    ]
)
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("point", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("currentSpeed", T.DoubleType()),
        T.StructField("delay_seconds", T.IntegerType()),
    ]
)
_HISTORY_FILES_SCHEMA = T.StructType(
    HISTORY_SCHEMA.fields
    + [T.StructField("hour", T.LongType()), T.StructField("batch", T.LongType())]
)


class Snapshots:
    """A small keyed table kept in two alternating snapshot slots."""

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType):
        self.spark, self.folder, self.schema = spark, folder.rstrip("/"), schema

    def path(self, batch_id: int) -> str:
        return f"{self.folder}/slot={batch_id % 2}"

    def read(self, batch_id: int) -> DataFrame:
        """The snapshot written by ``batch_id``; empty before the first batch."""
        if batch_id < 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path(batch_id))

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self.path(batch_id))


def _write_output(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/batch={batch_id}")


def run_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    *,
    trigger: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Run ``handler(batch, batch_id)`` on every micro-batch, with offsets kept in ``checkpoint``."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger is not None:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def latest_status_handler(spark: SparkSession, folder: str) -> Callable[[DataFrame, int], None]:
    """Upsert each batch's latest valid reading per point into the status table.

    A point's row is replaced only by a reading with a later event time
    (ties: greater partition, then offset), so late readings never replace a
    newer one and the final table does not depend on batch boundaries.
    """
    snapshots = Snapshots(spark, f"{folder}/status", STATUS_SCHEMA)

    def handle(records: DataFrame, batch_id: int) -> None:
        fresh = cleaning.feature_readings(records).select(*STATUS_COLUMNS)
        merged = snapshots.read(batch_id - 1).unionByName(fresh)
        latest = merged.groupBy("point").agg(
            F.max(F.struct(*STATUS_COLUMNS[1:])).alias("s")
        ).select("point", "s.*")
        snapshots.write(latest, batch_id)

    return handle


def read_status(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """The status table as of ``batch_id``, in the published column order."""
    status = Snapshots(spark, f"{folder}/status", STATUS_SCHEMA).read(batch_id)
    return status.select(
        "point",
        "event_time",
        "currentSpeed",
        "congestion_ratio",
        "delay_seconds",
        "roadClosure",
        "traffic_condition",
    )


def congestion_alert_handler(
    spark: SparkSession, folder: str, chunk_micros: int = MICROS_PER_MINUTE
) -> Callable[[DataFrame, int], None]:
    """Emit alerts when a point turns stand-still or closed, carrying its last label across batches.

    Within a batch, readings are ordered by event time, partition and offset.
    The first reading of a point in a batch is compared with the last reading
    seen in earlier batches, whatever their event times: a stream judges
    readings in arrival order across batches.
    """
    state = Snapshots(spark, f"{folder}/last_label", LABEL_STATE_SCHEMA)
    alerts_folder = f"{folder}/alerts"
    order = ["_phase", *episodes.ORDER]

    def handle(records: DataFrame, batch_id: int) -> None:
        fresh = cleaning.feature_readings(records).select(*LABEL_STATE_SCHEMA.fieldNames()).persist()
        carried = state.read(batch_id - 1)
        rows = carried.withColumn("_phase", F.lit(0)).unionByName(fresh.withColumn("_phase", F.lit(1)))
        # Carried labels sort before every reading of the batch: chunk -1.
        chunk = F.when(F.col("_phase") == 0, F.lit(-1).cast("long")).otherwise(
            floor_micros("event_time", chunk_micros)
        )
        chunked = S.co_partition(S.with_chunk(rows, chunk), ["point"]).dropDuplicates(
            ["point", S.CHUNK, *order]
        )
        with_prev = S.with_previous(chunked, ["point"], order, ["traffic_condition"])
        prev = F.col("prev.traffic_condition")
        changes = with_prev.filter(
            (F.col("_phase") == 1) & prev.isNotNull() & (prev != F.col("traffic_condition"))
        ).select(
            "point",
            "event_time",
            prev.alias("from_condition"),
            F.col("traffic_condition").alias("to_condition"),
        )
        _write_output(episodes.congestion_alerts(changes), alerts_folder, batch_id)
        last = rows.groupBy("point").agg(
            F.max(F.struct(*order, "traffic_condition")).alias("s")
        )
        state.write(last.select("point", "s.*").drop("_phase"), batch_id)
        fresh.unpersist()

    return handle


ALERT_SCHEMA = "point STRING, event_time TIMESTAMP, from_condition STRING, to_condition STRING"


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """All alerts appended so far, one folder per batch."""
    schema = f"{ALERT_SCHEMA}, batch INT"
    return spark.read.schema(schema).parquet(f"{folder}/alerts").drop("batch")


TIMES_SCHEMA = T.StructType([T.StructField("point", T.StringType()), T.StructField("event_time", T.TimestampType())])
SILENCE_SCHEMA = "point STRING, last_seen TIMESTAMP, alert_at TIMESTAMP"


def silent_point_handler(
    spark: SparkSession, folder: str, silence_minutes: int = episodes.GAP_MINUTES, late_minutes: int = 10
) -> Callable[[DataFrame, int], None]:
    """Alert once for every reading that no other of its point follows within ``silence_minutes``.

    Time goes by the newest valid reading of all points, so a point that never reports
    again is noticed as soon as others go on. A silence is judged ``late_minutes`` after it
    is complete. Until then its reading is kept, also across restarts; readings that arrive
    when their own silence has already been judged are ignored.
    """
    state = Snapshots(spark, f"{folder}/recent", TIMES_SCHEMA)
    wait, at = (silence_minutes + late_minutes) * MICROS_PER_MINUTE, F.unix_micros("event_time")

    def handle(records: DataFrame, batch_id: int) -> None:
        earlier = state.read(batch_id - 1)
        judged = earlier.agg(F.max(at) - wait).first()[0]
        open_ = F.lit(True) if judged is None else at > judged
        fresh = cleaning.feature_readings(records).select("point", "event_time")
        state.write(earlier.unionByName(fresh).where(open_).distinct(), batch_id)
        times = state.read(batch_id)
        due = times.agg((F.max(at) - wait).alias("due"))
        followed_late = episodes.reading_gaps(times, silence_minutes).select("point", F.col("gap_start").alias("last_seen"))
        last = times.groupBy("point").agg(F.max("event_time").alias("last_seen"))
        silences = followed_late.union(last).join(F.broadcast(due), F.unix_micros("last_seen") <= F.col("due"))
        alert_at = F.col("last_seen") + F.expr(f"INTERVAL {silence_minutes} MINUTES")
        _write_output(silences.select("point", "last_seen", alert_at.alias("alert_at")), f"{folder}/silences", batch_id)

    return handle


def read_silences(spark: SparkSession, folder: str) -> DataFrame:
    """All silences alerted so far."""
    return spark.read.schema(f"{SILENCE_SCHEMA}, batch INT").parquet(f"{folder}/silences").drop("batch")


def model_table_handler(spark: SparkSession, folder: str) -> Callable[[DataFrame, int], None]:
    """Append each batch's model-table rows, with trailing means over earlier and current readings.

    Valid readings of every batch are kept in ``history`` (partitioned by
    event hour and batch). A batch's frames see the readings of earlier
    batches from 10 minutes before its earliest event on, plus its own; rows
    already written are not revised when a reading arrives late.
    """
    history = f"{folder}/history"
    output = f"{folder}/model_table"

    def handle(records: DataFrame, batch_id: int) -> None:
        valid = cleaning.feature_readings(records).persist()
        fresh = model_table.model_rows(valid)
        lo, hi = fresh.agg(F.min("event_time"), F.max("event_time")).first()
        if lo is None:
            _write_output(spark.createDataFrame([], MODEL_TABLE_SCHEMA), output, batch_id)
            valid.unpersist()
            return
        lo_micros = int(lo.timestamp() * 1_000_000) - model_table.FRAME_MICROS
        first_hour = lo_micros // MICROS_PER_HOUR
        last_hour = int(hi.timestamp() * 1_000_000) // MICROS_PER_HOUR
        reader = spark.read.schema(_HISTORY_FILES_SCHEMA).option("basePath", history)
        try:
            earlier = reader.parquet(history).filter(
                F.col("hour").between(first_hour, last_hour)
                & (F.col("batch") < batch_id)
                & (F.unix_micros("event_time") >= lo_micros)
            ).select(*HISTORY_SCHEMA.fieldNames())
        except AnalysisException:
            # No history before the first batch.
            earlier = spark.createDataFrame([], HISTORY_SCHEMA)
        context = earlier.select(
            "point",
            "event_time",
            "currentSpeed",
            F.lit(None).cast("double").alias("freeFlowSpeed"),
            F.lit(None).cast("double").alias("congestion_ratio"),
            F.lit(None).cast("int").alias("hour"),
            F.lit(None).cast("string").alias("frc"),
            "delay_seconds",
            F.lit(False).alias(model_table.EMIT),
        )
        rows = fresh.withColumn(model_table.EMIT, F.lit(True)).unionByName(context)
        out = model_table.trailing_means(rows)
        _write_output(out.select(*model_table.MODEL_TABLE_COLUMNS), output, batch_id)
        (
            valid.select(*HISTORY_SCHEMA.fieldNames())
            .withColumn("hour", floor_micros("event_time", MICROS_PER_HOUR))
            .withColumn("batch", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("hour", "batch")
            .parquet(history)
        )
        valid.unpersist()

    return handle


def read_model_table(spark: SparkSession, folder: str) -> DataFrame:
    schema = T.StructType(MODEL_TABLE_SCHEMA.fields + [T.StructField("batch", T.IntegerType())])
    return spark.read.schema(schema).parquet(f"{folder}/model_table").drop("batch")
