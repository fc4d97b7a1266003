"""Shared fixtures: one local Spark session and DuckDB views of the test tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from anchorline.plans import features
from anchorline.session import build_session
from anchorline.sources import SCHEMAS

TABLES = list(SCHEMAS)


def data_dir(scale: str) -> str:
    """Folder of one test scale (``sf0.001``, ``sf0.01``, ``odd``...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="anchorline-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="anchorline-test-ckpt-"))
    yield session


@pytest.fixture
def stored_plans(monkeypatch):
    """Physical plans of the intermediate tables that the feature matrices write during a test."""
    plans, stash = [], features.stash

    def noted(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stash(df, name)

    monkeypatch.setattr(features, "stash", noted)
    return plans


def purchase_scans(plans: list[str]) -> list[str]:
    """The scans of the purchase headers in physical plans."""
    return [line for plan in plans for line in plan.splitlines() if "FileScan parquet" in line and "tx_headers" in line]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v).isoformat()
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return sorted((tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False)), key=repr)


def assert_same_rows(spark_df, sql: str, root: str) -> None:
    """The Spark result and the SQL result hold the same multiset of rows."""
    got = spark_df.toPandas()
    want = duck(root).execute(sql).fetchdf()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows_of(got), rows_of(want)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    diff = [(a, b) for a, b in zip(g, w) if a != b]
    assert not diff, diff[:5]


def assert_same_records(spark_df, want: list[dict]) -> None:
    """The Spark result and ``want`` hold the same multiset of rows, in the columns of the result."""
    columns = spark_df.columns
    assert not want or set(columns) == set(want[0]), (columns, list(want[0]))
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=repr)
    expected = sorted((tuple(_norm(r[c]) for c in columns) for r in want), key=repr)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    diff = [(a, b) for a, b in zip(got, expected) if a != b]
    assert not diff, diff[:3]
