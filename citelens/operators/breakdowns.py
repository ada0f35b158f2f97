"""Frequency tables of several columns at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column, value, count``: rows per distinct non-null value of each
    column, values as text (integers in plain decimal), nulls left out.

    All columns are counted in one pass: the table is unpivoted in the scan
    and counted with one partial aggregate, so only distinct
    (column, value) pairs are shuffled, however skewed a value is.
    """
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    long = as_text.unpivot(
        ids=[], values=list(columns), variableColumnName="column", valueColumnName="value"
    )
    return (
        long.where(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count("*").alias("count"))
    )
