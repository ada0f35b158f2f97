"""Hand-derived pseudo h-index case, and order statistics against NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citelens.operators.order_stats import approx_median, exact_median
from citelens.plans import impact
from conftest import frame

IMPACT = """
pub_set_no1,p,mcs
1,4,25
2,1,1
3,0,7
4,100,100
5,5,
6,2,-2
7,4,1
8,3,nan
"""
EXPECTED = {1: 5.4, 2: 0.54, 3: 0.0, 4: 54.0, 5: None, 6: None, 7: 1.08, 8: None}


@pytest.fixture(scope="module")
def scores(spark):
    return impact.pseudo_h_index(frame(spark, IMPACT, "pub_set_no1 bigint, p double, mcs double"))


def test_pseudo_h(scores):
    got = {r["cluster_id"]: r["pseudo_h"] for r in scores.collect()}
    assert got.keys() == EXPECTED.keys()
    for key, value in EXPECTED.items():
        assert got[key] == pytest.approx(value) if value is not None else got[key] is None
    nan_row = [r for r in scores.collect() if r["cluster_id"] == 8][0]
    assert nan_row["mcs"] is None


def test_summary_trims_at_two_sigma_not_mean_plus(scores):
    summary = impact.pseudo_h_summary(scores).collect()[0]
    assert summary["n"] == 5
    assert summary["median"] == pytest.approx(1.08)
    assert summary["stddev"] == pytest.approx(20.9854, abs=1e-4)
    assert summary["threshold"] == pytest.approx(41.9708, abs=1e-4)
    assert summary["kept"] == 4
    assert impact.pseudo_h_trimmed(scores).count() == 4
    hist = impact.impact_distribution(scores).collect()
    assert sum(r["count"] for r in hist) == 4 and len(hist) == 100


def test_empty_summary(spark):
    empty = impact.pseudo_h_index(spark.createDataFrame([], "pub_set_no1 bigint, p double, mcs double"))
    row = impact.pseudo_h_summary(empty).collect()[0]
    assert row["n"] == 0 and row["median"] is None and row["stddev"] is None and row["kept"] == 0


@settings(max_examples=15, deadline=None)
@given(st.lists(st.sampled_from([0.0, 1.0, 1.5, 2.0, 7.25, -3.0, 1e6]) | st.floats(-1e6, 1e6, allow_nan=False), min_size=1, max_size=60))
def test_exact_median_matches_numpy_when_narrowing(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    # A tiny in-task limit forces the narrowing passes.
    n, median = exact_median(df, "x", buckets=4)
    assert n == len(values)
    assert median == np.median(values)


@pytest.mark.parametrize("values", [
    [math.inf, 1.0, 2.0, 7.0], [1.0, math.inf], [math.inf] * 3, [-math.inf, 1.0, 4.0, math.inf], [-math.inf, -math.inf, 5.0],
    [-1.7e308, 1.7e308, 1.0, 2.0], [3.0, math.inf, math.inf], [5e-324, 0.0, 1e-320],
])
def test_exact_median_with_infinite_and_extreme_values(spark, values):
    df = spark.createDataFrame([(v,) for v in [*values, math.nan, None]], "x double")
    assert exact_median(df, "x", buckets=4) == (len(values), np.median(values))


def test_approx_median_rank_within_tolerance(spark):
    values = [float(v) for v in np.random.default_rng(7).lognormal(size=5000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    row = approx_median(df, "x", relative_error=0.01).collect()[0]
    ranked = sorted(values)
    rank = ranked.index(row["median"])
    assert row["n"] == 5000
    assert abs(rank - 2500) <= 0.01 * 5000 and not math.isnan(row["median"])


@pytest.mark.parametrize("counting", ["full", "frac"])
def test_approx_median_on_tables_within_rank_tolerance(spark, small, odd, counting):
    from citelens import jobs

    for folder in (small, odd):
        row = getattr(jobs, f"pseudo_h_approx_median_{counting}")(spark, folder).collect()[0]
        values = sorted(
            r[0] for r in getattr(jobs, f"pseudo_h_{counting}")(spark, folder).select("pseudo_h").collect()
            if r[0] is not None
        )
        assert row["n"] == len(values)
        first, last = values.index(row["median"]), len(values) - 1 - values[::-1].index(row["median"])
        middle = len(values) / 2
        assert min(abs(first - middle), abs(last - middle), 0 if first <= middle <= last else math.inf) <= 0.01 * len(values)
