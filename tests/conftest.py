"""Shared fixtures: a local Spark session, the data folder and DuckDB views.

The folder holding the sf0.001, sf0.01 and sf0.1 data sets (and the small
``odd`` set with nulls and repeated rows) comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from tidepool.session import RECOMMENDED_CONF

PROJECT_TABLES = ["page_views", "posts", "user_records", "subject_schemas", "quake_polls",
                  "bar_polls", "price_history", "telemetry", "push_responses"]


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = (SparkSession.builder.master("local[4]").appName("tidepool-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None)
            or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidepool-tests-"))
    return session


def duck_for(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    return con


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (bytes, bytearray)):
        return v.hex()
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).isoformat()
    if isinstance(v, datetime.datetime):
        return (v.astimezone(datetime.timezone.utc).replace(tzinfo=None) if v.tzinfo else v).isoformat()
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day).isoformat()
    if isinstance(v, dict):
        return str(sorted(v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return str([_cell(x) for x in v])
    if isinstance(v, (float, np.floating)):
        return repr(round(float(v), 6))
    if isinstance(v, (np.integer,)):
        return int(v)
    return v


def normalized(pdf: pd.DataFrame, cols: list[str]) -> pd.DataFrame:
    out = pdf[cols].copy()
    for c in cols:
        out[c] = out[c].map(_cell)
    return out.astype(str).sort_values(cols).reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, cols: list[str]) -> None:
    assert set(actual.columns) >= set(cols) and set(expected.columns) >= set(cols), \
        (list(actual.columns), list(expected.columns))
    a, e = normalized(actual, cols), normalized(expected, cols)
    if not a.equals(e):
        diff = a.merge(e, how="outer", indicator=True)
        diff = diff[diff["_merge"] != "both"]
        raise AssertionError(f"{len(a)} vs {len(e)} rows; differing:\n{diff.head(20).to_string()}")
