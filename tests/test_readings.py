"""Edge readings through both validation profiles and both labels.

The messages are made up for the tests: one base reading (ratio 0.5,
delay 60) patched one field at a time.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from roadpulse.functions import readings as R
from roadpulse.operators import cleaning
from roadpulse.schemas import ENVELOPE_SCHEMA, READING_FIELDS

BASE = {
    "point": "P1",
    "currentSpeed": 50.0,
    "freeFlowSpeed": 100.0,
    "currentTravelTime": 120,
    "freeFlowTravelTime": 60,
    "confidence": 0.9,
    "roadClosure": False,
    "frc": "FRC2",
}
DROPPED = None

# patch -> (ingest profile label, feature profile label); None means dropped.
EDGE_CASES = [
    ({}, "HEAVY", "HEAVY"),
    ({"currentSpeed": 0}, "FREE_FLOW", "STAND STILL"),
    ({"currentSpeed": 19}, "FREE_FLOW", "STAND STILL"),
    ({"currentSpeed": 20}, "MODERATE", "STAND STILL"),
    ({"currentSpeed": 30}, "MODERATE", "HEAVY"),
    ({"currentSpeed": 49}, "MODERATE", "HEAVY"),
    ({"currentSpeed": 49.5}, "FREE_FLOW", "HEAVY"),
    ({"currentSpeed": 60}, "HEAVY", "MODERATE"),
    ({"currentSpeed": 80}, "HEAVY", "MODERATE"),
    ({"currentSpeed": 80.5}, "FREE_FLOW", "MODERATE"),
    ({"currentSpeed": 81}, "STAND STILL", "MODERATE"),
    ({"currentSpeed": 90}, "STAND STILL", "FREE_FLOW"),
    ({"currentSpeed": 100}, "STAND STILL", "FREE_FLOW"),
    ({"currentSpeed": 110}, "FREE_FLOW", "FREE_FLOW"),
    ({"currentSpeed": -1}, DROPPED, "STAND STILL"),
    ({"currentSpeed": None}, "FREE_FLOW", "STAND STILL"),
    ({"currentSpeed": "fast"}, "FREE_FLOW", "STAND STILL"),
    ({"currentSpeed": "NaN"}, "FREE_FLOW", "STAND STILL"),
    ({"freeFlowSpeed": 0}, DROPPED, DROPPED),
    ({"freeFlowSpeed": None}, DROPPED, DROPPED),
    ({"freeFlowTravelTime": 0}, "HEAVY", DROPPED),
    ({"currentTravelTime": None}, "HEAVY", "HEAVY"),
    ({"confidence": None}, "HEAVY", "HEAVY"),
    ({"confidence": 1.0}, "HEAVY", "HEAVY"),
    ({"confidence": 1.01}, DROPPED, DROPPED),
    ({"confidence": -0.1}, DROPPED, DROPPED),
    ({"roadClosure": True}, "CLOSED", "CLOSED"),
    ({"roadClosure": None}, "HEAVY", "HEAVY"),
]


def _records(spark, values):
    ts = dt.datetime(2026, 4, 6, 8, 0, tzinfo=dt.timezone.utc)
    rows = [
        (b"P1", None if v is None else v.encode(), "traffic_events", 0, i, ts, 0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def _labels(spark, patch):
    msg = json.dumps({**BASE, **patch})
    records = _records(spark, [msg])
    raw = cleaning.clean_reading(cleaning.raw_readings(records))
    ingest = cleaning.with_metrics(cleaning.valid_for_ingest(raw), R.condition_by_bands).collect()
    feature = cleaning.feature_readings(records).collect()
    return (
        ingest[0]["traffic_condition"] if ingest else None,
        feature[0]["traffic_condition"] if feature else None,
    )


@pytest.mark.parametrize("patch,ingest,feature", EDGE_CASES)
def test_edge_reading_labels(spark, patch, ingest, feature):
    assert _labels(spark, patch) == (ingest, feature)


def test_missing_travel_time_gives_negative_delay(spark):
    records = _records(spark, [json.dumps({**BASE, "currentTravelTime": None})])
    row = cleaning.feature_readings(records).first()
    assert row["delay_seconds"] == -60


def test_malformed_messages_have_no_fields_and_are_dropped(spark):
    # Made-up malformed payloads: plain text, empty, NULL, truncated, an array.
    bad = ["not json", "", None, '{"point":"P1","currentSpeed":5', json.dumps([BASE])]
    records = _records(spark, bad)
    raw = cleaning.raw_readings(records).collect()
    assert len(raw) == len(bad)
    for r in raw:
        assert all(r[f] is None for f in BASE), r
    assert cleaning.feature_readings(records).count() == 0
    assert cleaning.ingest_readings(records).count() == 0


def test_integer_written_with_decimal_point_is_mistyped(spark):
    msg = json.dumps({**BASE}).replace('"currentTravelTime": 120', '"currentTravelTime": 120.0')
    row = cleaning.raw_readings(_records(spark, [msg])).first()
    assert row["currentTravelTime"] is None
    assert row["currentSpeed"] == 50.0


def test_point_and_road_class_cleaning(spark):
    # Made-up points: padded, NULL, blank, tab and no-break space inside.
    cases = [(" P1 ", "P1"), (None, "UNKNOWN"), ("   ", ""), ("\tP1", "\tP1"), ("P1 ", "P1 ")]
    msgs = [json.dumps({**BASE, "point": p, "frc": " frc2 "}) for p, _ in cases]
    rows = cleaning.feature_readings(_records(spark, msgs)).orderBy("offset").collect()
    assert [r["point"] for r in rows] == [want for _, want in cases]
    assert {r["frc"] for r in rows} == {"FRC2"}
    nulls = cleaning.feature_readings(_records(spark, [json.dumps({**BASE, "frc": None})]))
    assert nulls.first()["frc"] == "UNKNOWN"


def test_invalid_key_bytes_become_replacement_characters(spark):
    ts = dt.datetime(2026, 4, 6, tzinfo=dt.timezone.utc)
    rows = [(b"\xffP1", json.dumps(BASE).encode(), "t", 0, 0, ts, 0), (None, None, "t", 0, 1, ts, 0)]
    got = cleaning.raw_readings(spark.createDataFrame(rows, ENVELOPE_SCHEMA)).orderBy("offset").collect()
    assert got[0]["message_key"] == "�P1"
    assert got[1]["message_key"] is None


def test_ratio_and_delay_use_safe_arithmetic(spark):
    df = spark.createDataFrame([(1.0, 0.0, 2147483647, -1)], "a DOUBLE, b DOUBLE, c INT, d INT")
    row = df.select(R.congestion_ratio("a", "b").alias("r"), R.delay_seconds("c", "d").alias("s")).first()
    assert row["r"] is None and row["s"] is None
    assert df.select(F.lit(1)).count() == 1


@pytest.mark.parametrize(
    "text, point, frc, speed",
    [
        ('{"point":"A","frc":"FRC1","currentSpeed":3}', "A", "FRC1", 3.0),
        ('{"point":123,"frc":3,"currentSpeed":2.5}', None, None, 2.5),
        ('{"point":{"a":1},"frc":"FRC1"}', None, "FRC1", None),
        ('{"point":"A"} trailing', None, None, None),
        ('{"point":"A"}{"point":"B"}', None, None, None),
        ('{"point":"A"},{"point":"B"}', None, None, None),
        ('{"point":"A"}] x', None, None, None),
        ("{'point':'A'}", None, None, None),
        ('{"point":"A","currentSpeed":"Infinity"}', "A", None, None),
        ('{"point":"A ]}","currentSpeed":"fast"}', "A ]}", None, None),
        ('[{"point":"A"}]', None, None, None),
    ],
)
def test_only_one_whole_object_with_typed_fields_is_read(spark, text, point, frc, speed):
    read = spark.createDataFrame([(text,)], "t string").select(F.inline(F.array(R.parse_reading("t"))))
    row = read.first()
    assert (row.point, row.frc, row.currentSpeed) == (point, frc, speed)


@pytest.mark.parametrize(
    "text",
    [
        '{"point":"A","currentSpeed":NaN}',
        '{"point":"A","currentSpeed":-Infinity}',
        '{"point":"A","currentSpeed":5},"complete":true,"x":{"a":1}',
        '{"point":"A"},{"_mark":"1"}',
        '{"point":"A"}],[{"point":"B"}',
        '{"point":"A"},{"point":"B"}',
        '[{"point":"A"}]',
        '"A"',
    ],
)
def test_what_is_not_one_json_object_has_no_fields(spark, text):
    # Made-up texts, some of them written to close the parser's frame early.
    row = spark.createDataFrame([(text,)], "t string").select(R.parse_reading("t").alias("r")).first().r
    assert set(row.asDict().values()) == {None}


def test_quoted_nan_and_a_point_of_that_name_are_read(spark):
    text = '{"point":"NaN","currentSpeed":"NaN","freeFlowSpeed":"fast","frc":"Infinity","confidence":0.5}'
    row = spark.createDataFrame([(text,)], "t string").select(R.parse_reading("t").alias("r")).first().r
    assert (row.point, row.frc, row.freeFlowSpeed, row.confidence) == ("NaN", "Infinity", None, 0.5)
    assert row.currentSpeed != row.currentSpeed


def test_records_are_read_like_single_messages_and_in_compiled_steps(spark):
    # Made-up messages, some of them broken on purpose.
    texts = [json.dumps(BASE), '{"point":7,"confidence":"NaN"}', '{"point":"A"} x', "[]", "", '{"frc":"F","currentSpeed":"fast"}', None]
    records = spark.createDataFrame(
        [(None, None if t is None else t.encode(), "t", 0, i, dt.datetime(2026, 1, 1), 0) for i, t in enumerate(texts)], ENVELOPE_SCHEMA
    )
    raw = cleaning.raw_readings(records)
    read = raw.select("offset", *READING_FIELDS)
    single = records.select("offset", F.inline(F.array(R.parse_reading(records["value"].cast("string")))))
    assert read.exceptAll(single).isEmpty() and read.count() == single.count() == len(texts)
    plan = cleaning.feature_readings(records)._jdf.queryExecution().optimizedPlan().toString()
    assert "lambda" not in plan  # functions on arrays are interpreted
    assert not [line for line in plan.splitlines() if "Filter" in line and "_mark" in line]
