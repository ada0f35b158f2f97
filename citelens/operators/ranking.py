"""Top rows of a table in a total order, numbered."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_rows(df: DataFrame, order: Sequence[Column], n: int, rank_column: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order``, with their position 1..n.

    Planned as a distributed top-k (each task keeps its best ``n``), so only
    ``n`` rows per task reach the final step; numbering then runs over at
    most ``n`` rows.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_column, F.row_number().over(Window.orderBy(*order)))
