"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB oracle."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import Row, SparkSession

TABLES = [
    "access_logs", "quotes", "patients", "shoppers", "passengers", "flowers", "ratings", "staff",
    "salaries", "job_titles", "feed_messages", "lexicon", "documents", "embeddings",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="quarry-tests-")
    session = (SparkSession.builder.master("local[4]").appName("quarry-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "4g")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, (Row, dict)):  # a struct
        return tuple(_norm(x) for x in (v.values() if isinstance(v, dict) else v))
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)) if x is None else "", x if x is not None else 0)
                 for x in row)


def assert_same_rows(spark_rows, oracle_rows, ordered: bool = False, rel_tol: float = 1e-6):
    """Compare two row lists as multisets (or in order), doubles within a tolerance."""
    a = [tuple(r) for r in spark_rows]
    b = [tuple(r) for r in oracle_rows]
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    if not ordered:
        a = sorted(a, key=lambda r: _key([_norm(x) for x in r]))
        b = sorted(b, key=lambda r: _key([_norm(x) for x in r]))
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb), (ra, rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (ra, rb)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel_tol, abs_tol=1e-9), (ra, rb)
            else:
                assert _norm(x) == _norm(y), (ra, rb)


def check_against_sql(spark_df, data_dir: str, sql: str, ordered: bool = False):
    rows = spark_df.collect()
    cur = duck(data_dir).execute(sql)
    oracle = cur.fetchall()
    assert list(spark_df.columns) == [d[0] for d in cur.description]
    assert_same_rows(rows, oracle, ordered)
    return rows
