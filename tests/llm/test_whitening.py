"""Whitening against plain arithmetic over small vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from citelens.llm.whitening import cross_products, whiten

SCHEMA = "vec_id long, embedding array<float>, key string, vector int, whitened int"


def table(spark, vectors, first=0):
    """Rows with surplus columns that are named like the operator's own."""
    return spark.createDataFrame([(first + i, v, "x", 1, 2) for i, v in enumerate(vectors)], SCHEMA)


def whole(vectors):
    return np.floor(np.array(vectors, np.float32).astype(float) * 1024).astype(int) + 100_000


def test_cross_products_are_exact():
    random = np.random.default_rng(3)
    x = np.column_stack([random.integers(-5, 5, 130), random.integers(-(2**61), 2**61, 130), np.full(130, 7), random.integers(0, 2**20, 130)])
    ones = np.column_stack([np.ones(130, int), x]).astype(object)
    assert (cross_products(x) == ones.T @ ones).all()


def test_whitening_equals_plain_arithmetic(spark):
    random = np.random.default_rng(5)
    vectors = (random.normal(size=(700, 11)) @ random.normal(size=(11, 11)) - 150 * np.eye(11)[0]).astype(np.float32).tolist()
    odd = [None, [], [None] * 11, [float("nan")] * 11, [float("inf")] * 11, [0.5] * 3]
    got = whiten(table(spark, vectors + odd).repartition(5)).toPandas()
    assert len(got) == 700 * 8 and set(got.vec_id) == set(range(700)) and set(got.n) == {700}
    x = whole(vectors)
    exact = [sum((700 * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0))) for row in x]
    assert got[got.component == 1].sort_values("vec_id").deviation.map(int).tolist() == exact
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    for c in range(1, 9):
        part = got[got.component == c].sort_values("vec_id")
        want = (x - x.mean(axis=0)) @ directions[:, -c] / np.sqrt(values[-c])
        assert min(np.abs(part.whitened - want).max(), np.abs(part.whitened + want).max()) < 1e-6
        assert part.explained.iloc[0] == pytest.approx(values[-c] / values.sum(), rel=1e-9)
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-8


def test_repeated_rows_and_rows_without_a_key(spark):
    rows = [(1, [0.0, 1.0]), (1, [0.0, 1.0]), (None, [1.0, 1.0]), (4, [0.0, 3.0])]
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas()
    assert len(got) == 8 and set(got.n) == {4} and got.vec_id.isna().sum() == 2


def test_equal_and_missing_rows(spark):
    got = whiten(table(spark, [[0.25, 0.5]] * 3)).collect()
    assert len(got) == 6
    assert {(r["deviation"], r["whitened"], r["explained"], r["identity_error"]) for r in got} == {(0, None, None, None)}
    line = whiten(table(spark, [[0.0, 0.5], [1.0, 0.5]])).collect()
    assert {r["whitened"] for r in line if r["component"] == 2} == {None}
    assert sorted(round(r["whitened"], 9) for r in line if r["component"] == 1) == [-1, 1]
    empty = whiten(table(spark, [None]))
    assert empty.count() == 0 and empty.columns == whiten(table(spark, [[1.0]])).columns


def test_huge_components(spark):
    got = whiten(table(spark, [[3e38, 1.0], [-3e38, 2.0], [0.0, 3.0]])).where("component = 1").toPandas()
    largest, rest = 3 * 2**61, 3 * 1024
    assert got.sort_values("vec_id").deviation.map(int).tolist() == [largest**2 + rest**2, largest**2, rest**2]
    assert got.identity_error[0] < 1e-9


def test_result_is_independent_of_partitions(spark):
    vectors = np.random.default_rng(8).normal(size=(300, 9)).tolist()
    a, b = (whiten(table(spark, vectors).repartition(n)).orderBy("vec_id", "component").toPandas() for n in (1, 7))
    assert (a.deviation == b.deviation).all() and np.allclose(a.whitened, b.whitened, atol=1e-12)
