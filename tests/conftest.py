"""Shared fixtures: one local session, the table folders, and a comparer of a
Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("ledger_lines", "ledger_archives", "operators", "operator_movements", "people",
          "landed_files")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]")
               .appName("quarterbook-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="quarterbook-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="quarterbook-test-run-")


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (dt.datetime, dt.date)):
        if isinstance(v, dt.datetime):
            v = v.replace(tzinfo=None)
            return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat(sep=" ")
        return v.isoformat()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=_key)


def rows_of_pandas(pdf, cols):
    out = []
    for rec in pdf[list(cols)].itertuples(index=False, name=None):
        vals = []
        for v in rec:
            try:
                import pandas as pd
                if isinstance(v, pd.Timestamp):
                    vals.append(_norm(v.to_pydatetime()))
                    continue
                if v is pd.NaT or (not isinstance(v, (list, tuple)) and not hasattr(v, "tolist")
                                   and pd.isna(v)):
                    vals.append(None)
                    continue
            except (TypeError, ValueError):
                pass
            vals.append(_norm(v))
        out.append(tuple(vals))
    return sorted(out, key=_key)


def assert_same_rows(spark_df, tables_dir: str, sql: str, cols=None, tol: float = 1e-6):
    """The Spark result and the DuckDB result hold the same bag of rows."""
    cols = list(cols or spark_df.columns)
    expected = rows_of_pandas(duck(tables_dir, sql), cols)
    actual = rows_of_spark(spark_df, cols)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= tol * max(1.0, abs(y)), (a, e)
            else:
                assert x == y, (a, e)
