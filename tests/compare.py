"""Order-insensitive comparison of a Spark result with SQL run in DuckDB."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("flow_messages", "flow_responses", "monitored_points", "road_links")


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.sql(sql).to_arrow_table().to_pandas(date_as_object=True)


def _norm_value(v):
    if isinstance(v, (bool,)) or type(v).__name__ == "bool_":
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat().split("+")[0]
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return round(float(v), 6) + 0.0
    return v


def _is_null(v) -> bool:
    if v is None or v is pd.NaT or v is pd.NA:
        return True
    return isinstance(v, float) and math.isnan(v)


def normalize(df: pd.DataFrame) -> list[tuple]:
    """Rows as sorted tuples of comparable values; NULL and NaN both read as None."""
    rows = [
        tuple(None if _is_null(v) else _norm_value(v) for v in rec)
        for rec in df.itertuples(index=False, name=None)
    ]

    def key(r):
        return tuple((x is None, 0 if x is None else x) for x in r)

    return sorted(rows, key=key)


def assert_same(spark_df, tables_dir: str, sql: str, float_tol: float = 1e-6) -> int:
    """Assert equal columns and equal rows as multisets; returns the row count."""
    left = spark_df.toPandas()
    right = duckdb_result(tables_dir, sql)
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    a, b = normalize(left), normalize(right)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=float_tol, abs_tol=float_tol), (ra, rb)
            else:
                assert x == y, (ra, rb)
    return len(a)
