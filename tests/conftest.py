"""Shared fixtures: one local Spark session and the test-data folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import io
import os
import tempfile

import pandas as pd
import pytest

from citelens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        "citelens-tests",
        {"spark.sql.shuffle.partitions": "4", "spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    """The small copy of the tables with nulls, repeated rows and keys."""
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows folder in the test data")
    return folder


def frame(spark, text: str, schema: str):
    """A DataFrame from CSV text; an empty field is null. Columns are read
    as text and cast to ``schema`` by name."""
    pdf = pd.read_csv(io.StringIO(text.strip()), dtype=str, keep_default_na=False, na_values=[""])
    pdf = pdf.astype(object).where(pdf.notna(), None)
    df = spark.createDataFrame(pdf.values.tolist(), ", ".join(f"`{c}` string" for c in pdf.columns))
    types = dict(part.strip().split(" ", 1) for part in schema.split(","))
    return df.select(*[df[c].cast(types.get(c, "string")).alias(c) for c in df.columns])


def rows(df, order=None):
    """Collected rows as tuples, sorted for comparison."""
    out = [tuple(r) for r in df.collect()]
    return out if order else sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))
