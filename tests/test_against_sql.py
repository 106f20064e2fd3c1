"""Every job whose result SQL can state is compared with that SQL run in DuckDB.

Both the regular tables and the odd tables (NULLs, repeated rows, repeated
keys, padded points) are used.
"""

from __future__ import annotations

import pytest

from roadpulse import jobs
from roadpulse.plans import (
    points,
)
from roadpulse.streaming import queries as streams
from tests.compare import assert_same


def test_clean_ingest_matches_sql(spark, sf001):
    got = jobs.clean_ingest(spark, sf001)
    assert got.filter("processed_at IS NULL").count() == 0
    sql = f"SELECT * EXCLUDE (processed_at) FROM ({streams.CLEAN_INGEST_SQL})"
    assert_same(got.drop("processed_at"), sf001, sql)
