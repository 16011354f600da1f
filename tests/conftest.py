"""Shared fixtures: one local Spark session and DuckDB reference runs.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets is
read from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from vintagepanel.session import build_session

TABLES = ("rate_history", "raw_extract", "rate_mart", "area_members")


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[8]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny():
    return data_dir("sf0.001")


def duck_rows(sql: str, folder: str, tables=TABLES, **frames):
    """Run ``sql`` in DuckDB over the Parquet tables of ``folder``.

    Extra pandas frames passed as keywords are registered as views too.
    """
    con = duckdb.connect()
    for name in tables:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, frame in frames.items():
        con.register(name, frame)
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    return names, [tuple(r) for r in result.fetchall()]


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__), str(v)) for v in row)


def spark_rows(df):
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(df, sql: str, folder: str, **frames):
    """The DataFrame and the DuckDB query return the same multiset of rows."""
    got_names, got = spark_rows(df)
    want_names, want = duck_rows(sql, folder, **frames)
    want = [tuple(_norm(v) for v in r) for r in want]
    assert got_names == want_names
    got.sort(key=_key)
    want.sort(key=_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g == w, (g, w)


def as_date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)
