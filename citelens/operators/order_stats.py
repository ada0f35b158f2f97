"""Order statistics over one numeric column without gathering it.

An exact median needs the values at the two middle ranks (one and the same for
an odd number of values). Instead of sorting the whole column into one task,
:func:`middle_values` narrows a value range: each pass counts the values per
equal-width bucket of the current range with a partial aggregate (at most
``buckets`` rows leave the tasks) and keeps the bucket that holds both ranks.
Where they fall into different buckets, they are the largest value of one and
the smallest of the next. Each pass strictly shrinks the range, so the loop
ends, and no task ever holds more than the buckets.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096


def _values(df: DataFrame, column: str) -> DataFrame:
    x = F.col(column).cast("double")
    return df.select(x.alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))


def middle_values(
    values: DataFrame, low: int, high: int, lo: float, hi: float, buckets: int = BUCKETS
) -> tuple[float, float]:
    """The ``low``-th and ``high``-th smallest (0-based, equal or adjacent) of
    the finite values of column ``x``, all of which lie in ``[lo, hi]``."""
    below = 0
    while lo < hi:
        scale = 1.0 if math.isfinite(hi - lo) else 0.5  # a range too wide for a double is halved
        place = (F.col("x") * scale - lo * scale) / (hi * scale - lo * scale) * buckets
        stats = (
            values.where(F.col("x").between(lo, hi))
            .groupBy(F.least(F.floor(place), F.lit(buckets - 1)).cast("int").alias("b"))
            .agg(F.count("*").alias("c"), F.min("x").alias("mn"), F.max("x").alias("mx"))
            .orderBy("b")
            .collect()
        )
        found = {}
        for row in stats:
            first, last = below, below + row["c"] - 1
            found |= {rank: value for rank, value in ((first, row["mn"]), (last, row["mx"])) if rank in (low, high)}
            if first <= low <= last:
                lo, hi, start = row["mn"], row["mx"], first
            below = last + 1
        if low in found and high in found:
            return found[low], found[high]
        below = start
    return lo, lo


def exact_median(
    df: DataFrame,
    column: str,
    buckets: int = BUCKETS,
) -> tuple[int, float | None]:
    """``(n, median)`` of the non-null, non-NaN values; the median is the
    mean of the two middle values when ``n`` is even, None when ``n`` is 0.
    Infinite values count and take their place at the ends."""
    infinite = float("inf")
    values = _values(df, column)
    finite = F.when(F.abs("x") < infinite, F.col("x"))
    row = values.agg(
        F.count("*").alias("n"), F.count(F.when(F.col("x") == -infinite, 1)).alias("lowest"),
        F.count(finite).alias("finite"), F.min(finite).alias("lo"), F.max(finite).alias("hi"),
    ).first()
    if row["n"] == 0:
        return 0, None
    ranks = [r - row["lowest"] for r in ((row["n"] - 1) // 2, row["n"] // 2)]
    ends = [-infinite if r < 0 else infinite if r >= row["finite"] else None for r in ranks]
    inner = [r for r, end in zip(ranks, ends) if end is None]
    if inner:
        found = middle_values(values.where(F.abs("x") < infinite), inner[0], inner[-1], row["lo"], row["hi"], buckets)
        ends = [value if end is None else end for value, end in zip(found, ends)]
    return row["n"], ends[0] / 2 + ends[1] / 2 if ends[0] != ends[1] else ends[0]


def approx_median(df: DataFrame, column: str, relative_error: float = 0.001) -> DataFrame:
    """One row ``n, median``: the exact count and a median from mergeable
    quantile sketches, one of the values, whose rank is within
    ``relative_error * n`` of the middle. Null when there are no values."""
    accuracy = max(1, int(round(1.0 / relative_error)))
    return _values(df, column).agg(
        F.count("*").alias("n"),
        F.percentile_approx("x", 0.5, accuracy).alias("median"),
    )
