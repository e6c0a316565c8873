"""Shared fixtures: one local Spark session, DuckDB views over the same
Parquet tables, and an order-insensitive result comparison."""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

TABLES = (
    "crash_units", "crash_persons", "crash_charges", "crash_endorsements",
    "crash_restrictions", "crash_damages", "crash_reports", "charge_lines",
)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="roadlens-test-")
    session = (SparkSession.builder.master("local[*]")
               .appName("roadlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="roadlens-case-")


def duck_rows(tables_dir: str, sql: str):
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, Decimal)) and not isinstance(v, bool):
        return (2, f"{float(v):.6g}")
    if isinstance(v, float):
        if math.isnan(v):
            return (3, "nan")
        return (2, f"{v:.6g}")
    return (4, str(v))


def normalise(rows):
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def assert_same(df, tables_dir: str, sql: str):
    """The Spark result equals the DuckDB result as a multiset of rows."""
    cols, expected = duck_rows(tables_dir, sql)
    got = [tuple(r) for r in df.collect()]
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    assert normalise(got) == normalise(expected)
