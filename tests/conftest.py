"""Shared fixtures: one local Spark session, the test-data folders, and DuckDB views over a folder."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["trials", "trial_lines", "trial_archives", "penalty_lines", "food_transactions", "store_orders"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (SparkSession.builder.master("local[4]").appName("tablewise-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every project table of ``folder`` as a view under its own name."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (bool, int, str)):
        return v
    return str(v)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, float) and isinstance(b, int) or isinstance(a, int) and isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def _sort_key(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def assert_rows_match(actual_rows, expected_rows, ordered: bool = False):
    """Rows equal as multisets (or in order), floats within 1e-6, dates compared as ISO text."""
    a = [tuple(_norm(v) for v in r) for r in actual_rows]
    e = [tuple(_norm(v) for v in r) for r in expected_rows]
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"row {i} width {len(x)} != {len(y)}"
        assert all(_close(p, q) for p, q in zip(x, y)), f"row {i}: {x} != {y}"


def assert_matches_sql(df, con: duckdb.DuckDBPyConnection, sql: str, ordered: bool = False):
    """A Spark result equals a DuckDB result: same column names and the same rows."""
    rel = con.sql(sql)
    assert list(df.columns) == list(rel.columns), f"{df.columns} != {rel.columns}"
    assert_rows_match(df.collect(), rel.fetchall(), ordered)
