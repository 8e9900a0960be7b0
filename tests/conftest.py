"""Shared fixtures: one local Spark session, the test-data folders and a
DuckDB connection with a view per table."""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pandas as pd
import pytest

from cellpulse.session import build_session

TABLES = [
    "counter_readings",
    "counter_messages",
    "kpi_catalog",
    "element_inventory",
    "kpi_history",
    "kpi_documents",
    "anomaly_documents",
    "board_views",
    "metric_messages",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[8]",
        "cellpulse-tests",
        {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"},
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    return v


def _sort_key(t):
    out = []
    for x in t:
        if isinstance(x, float):
            x = float(f"{x:.9g}")
        out.append((x is None, str(type(x)), x if x is not None else 0))
    return tuple(out)


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=_sort_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) != isinstance(b, float) and a is not None and b is not None:
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def spark_rows(df) -> list[tuple]:
    return rows_of([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    raw = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return rows_of([tuple(_to_py(r[i]) for i in idx) for r in raw])


def _to_py(v):
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
    if hasattr(v, "year") and hasattr(v, "hour"):
        return pd.Timestamp(v)
    return v


def assert_same(df, con, sql: str):
    got = [tuple(_to_py(v) for v in r) for r in df.collect()]
    got = rows_of(got)
    want = duck_rows(con, sql, df.columns)
    assert len(got) == len(want), (len(got), len(want))
    diffs = [(a, b) for a, b in zip(got, want) if not _close(a, b)]
    assert not diffs, diffs[:5]
