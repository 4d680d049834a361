"""Shared fixtures: one local Spark session, the test-data folders and DuckDB views."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

LANDED_TABLES = ["communes", "meteo_reponses", "meteo_mensuelle", "conso_departements",
                 "departements", "seuils_chauffage"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from heatcast.session import DEFAULT_CONF
    builder = (SparkSession.builder.master("local[8]").appName("heatcast-tests")
               .config("spark.sql.shuffle.partitions", "8"))
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="heatcast-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every landed table as a view under its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]


def _sortable(v):
    if v is None:
        return (1, "")
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return (0, float(v))
    if hasattr(v, "isoformat"):
        return (0, v.isoformat()[:10] if type(v) is datetime.date or v == datetime.datetime(v.year, v.month, v.day) else v.isoformat())
    return (0, str(v))


def _key(row):
    return tuple(_sortable(v) for v in row)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        if type(a) is datetime.date or type(b) is datetime.date:
            return a.isoformat()[:10] == b.isoformat()[:10]
        return str(a)[:26] == str(b)[:26]
    return a == b


def compare_rows(got: list[tuple], want: list[tuple], rel=1e-9, abs_=1e-9, ordered=False):
    """Multiset (or ordered) comparison with a float tolerance; returns mismatches."""
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    for g, w in zip(got, want):
        if len(g) != len(w) or not all(_close(a, b, rel, abs_) for a, b in zip(g, w)):
            problems.append(f"got {g} want {w}")
            if len(problems) > 8:
                break
    return problems
