"""Shared fixtures: one local Spark session, DuckDB over the same tables, comparison helpers.

The folder holding sf0.001, sf0.01 and sf0.1 comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pandas as pd
import pytest

from keyflow.session import build_session

TABLES = ["activities", "checkin_log", "watchlist", "keyset", "residents", "sentences",
          "offset_samples", "edits", "activity_lines"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="keyflow-tests-")
    session = build_session("local[8]", "keyflow-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g",
                                   "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="keyflow-scratch-")


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert(None)
            out[c] = s.dt.strftime("%Y-%m-%d %H:%M:%S.%f")
        else:
            out[c] = s.map(_cell)
    return out


def _cell(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return "<null>"
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(_cell(x) for x in v) + "]"
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert(None)
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if hasattr(v, "strftime"):
        return pd.Timestamp(v).tz_localize(None).strftime("%Y-%m-%d %H:%M:%S.%f") \
            if getattr(v, "tzinfo", None) is None else pd.Timestamp(v).tz_convert(None).strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return str(v)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    """Equal as multisets of rows over the actual frame's columns."""
    cols = list(actual.columns)
    a = _normalise(actual[cols])
    b = _normalise(expected[cols])
    a = a.sort_values(cols).reset_index(drop=True)
    b = b.sort_values(cols).reset_index(drop=True)
    if len(a) != len(b) or not a.equals(b):
        merged = a.merge(b, how="outer", indicator=True)
        diff = merged[merged["_merge"] != "both"]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; differences:\n{diff.head(20).to_string()}")


def check_against_sql(spark, duck, folder, job, sql) -> pd.DataFrame:
    actual = job(spark, folder).toPandas()
    expected = duck.execute(sql).df()
    assert_same_rows(actual, expected)
    return actual
