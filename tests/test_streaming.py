"""Stream scenarios with one made-up file per micro-batch: lateness, restart and de-duplication."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

from roadpulse import jobs

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
READING = {
    "point": "P1",
    "currentSpeed": 50.0,
    "freeFlowSpeed": 100.0,
    "currentTravelTime": 120,
    "freeFlowTravelTime": 60,
    "confidence": 0.9,
    "roadClosure": False,
    "frc": "FRC2",
}
ENVELOPE = pa.schema(
    [
        ("key", pa.binary()),
        ("value", pa.binary()),
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("timestamp", pa.timestamp("us", tz="UTC")),
        ("timestampType", pa.int32()),
    ]
)
# Event times (minutes after midnight) of each batch's file.
BATCHES = [[1, 9 + 59.999 / 60, 10], [19], [5, 20], [6], [7, 12], [45]]


class Topic:
    """A folder that receives one Parquet file of topic records per batch."""

    def __init__(self, folder: str):
        self.folder, self.files, self.offset = folder, 0, 0
        os.makedirs(folder, exist_ok=True)

    def land(self, minutes: list[float], offsets: list[int] | None = None, key: bytes = b"P1") -> None:
        rows = []
        for i, m in enumerate(minutes):
            offset = offsets[i] if offsets else self.offset
            self.offset += 1
            ts = T0 + dt.timedelta(microseconds=round(m * 60_000_000))
            rows.append((key, json.dumps(READING).encode(), "traffic_events", 0, offset, ts, 0))
        table = pa.Table.from_pylist([dict(zip(ENVELOPE.names, r)) for r in rows], schema=ENVELOPE)
        path = f"{self.folder}/batch-{self.files:03d}.parquet"
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + self.files * 10, 1_700_000_000 + self.files * 10))
        self.files += 1


def _counts(spark, folder):
    # The session runs in UTC, so window starts come back as naive UTC times.
    start = T0.replace(tzinfo=None)
    rows = jobs.read_feature_table(spark, folder).collect()
    return {int((r["window_start"] - start).total_seconds() // 60): r["traffic_events_10min"] for r in rows}


def test_live_raw_ingest_checkpoints_in_the_shared_folder(spark, data_root):
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    runs = os.path.join(root.removeprefix("file:"), "roadpulse", "runs")
    before = set(os.listdir(runs)) if os.path.isdir(runs) else set()
    query = jobs.run_raw_ingest(spark, jobs.topic_files(spark, f"{data_root}/sf0.001"))
    try:
        query.processAllAvailable()
        assert query.lastProgress is not None and query.lastProgress["numInputRows"] > 0
    finally:
        query.stop()
    new = [d for d in set(os.listdir(runs)) - before if d.startswith("raw_ingest-")]
    assert len(new) == 1 and os.path.isdir(os.path.join(runs, new[0], "checkpoint"))
