"""Shared fixtures: one local Spark session, the data folders, and result comparison."""

from __future__ import annotations

import math
import os
import tempfile
import time
from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[4]")
        .appName("riskstream-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


def normalize(value, digits: int = 4):
    """A hashable, comparable form of one result value."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits) + 0.0
    if isinstance(value, Decimal):
        return round(float(value), digits) + 0.0
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, date):
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("change_topic", "risk_topic", "risk_topic_next", "profile_snapshot", "customer", "events"):
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _split_floats(row: tuple) -> tuple[tuple, tuple]:
    exact, approx = [], []
    for value in row:
        if isinstance(value, float) and value != "NaN":
            exact.append("<float>")
            approx.append(value)
        else:
            exact.append(value)
    return tuple(exact), tuple(approx)


def same_multiset(left_rows, right_rows, rel: float = 1e-6, abs_tol: float = 1e-6) -> tuple[bool, list, list]:
    """Rows equal on exact fields and close on float fields, as multisets."""
    def grouped(rows):
        groups: dict[tuple, list] = {}
        for row in rows:
            exact, approx = _split_floats(row)
            groups.setdefault(exact, []).append(approx)
        return groups

    left, right = grouped(left_rows), grouped(right_rows)
    only_left, only_right = [], []
    for key in set(left) | set(right):
        a, b = sorted(left.get(key, [])), sorted(right.get(key, []))
        if len(a) != len(b):
            only_left.append((key, len(a)))
            only_right.append((key, len(b)))
            continue
        for x, y in zip(a, b):
            if not all(math.isclose(u, v, rel_tol=rel, abs_tol=abs_tol) for u, v in zip(x, y)):
                only_left.append((key, x))
                only_right.append((key, y))
    return not only_left and not only_right, only_left[:5], only_right[:5]


def assert_same_rows(df, sql: str, folder: str, digits: int = 9) -> None:
    """The DataFrame and the SQL give the same columns and the same multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, folder)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols]
    left = [tuple(normalize(v, digits) for v in row) for row in s_rows]
    right = [tuple(normalize(v, digits) for v in row) for row in d_rows]
    ok, only_spark, only_sql = same_multiset(left, right)
    assert ok, f"only in job: {only_spark}; only in SQL: {only_sql}"
