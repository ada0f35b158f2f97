"""Every report against its DuckDB reference SQL, on the smallest tables and
on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd
import pytest

from citelens import jobs
from citelens.plans import reference_sql

TABLES = ["articles", "citations", "authorships", "impact_full", "impact_frac"]
SQL = reference_sql()


def cell(value):
    if isinstance(value, (list, np.ndarray)):
        return tuple(cell(v) for v in value)
    if value is None or value is pd.NaT or value is pd.NA or (isinstance(value, float) and math.isnan(value)):
        return None
    if isinstance(value, float):
        return int(value) if value.is_integer() and abs(value) < 2**53 else value
    if hasattr(value, "strftime"):
        return value.strftime("%Y-%m-%d")
    if hasattr(value, "item"):
        return value.item()
    return value


def table_rows(pdf: pd.DataFrame) -> list[tuple]:
    out = [tuple(cell(v) for v in r) for r in pdf.itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def same(a: list[tuple], b: list[tuple]) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None or not math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-12):
                    return False
            elif u != v:
                return False
    return True


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def connections(small, odd):
    return {"small": (small, duck(small)), "odd": (odd, duck(odd))}


@pytest.mark.parametrize("where", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_reference_sql(spark, connections, where, name):
    folder, con = connections[where]
    got = getattr(jobs, name)(spark, folder).toPandas()
    want = con.execute(SQL[name]).df()
    assert list(got.columns) == list(want.columns)
    assert same(table_rows(got), table_rows(want))
