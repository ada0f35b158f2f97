"""Checks that stop a job on bad input.

A check is an expression that raises inside the task that meets the bad
row. It is put into a value that later steps need, so the optimizer cannot
prune it and no extra pass over the data is spent on validation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fail_if(condition: Column, message: Column | str, value: Column) -> Column:
    """``value``, or a job failure with ``message`` where ``condition`` holds."""
    if isinstance(message, str):
        message = F.lit(message)
    return F.when(condition, F.raise_error(message)).otherwise(value)


def require_columns(df: DataFrame, columns: Iterable[str], table: str) -> None:
    """Fail at once, naming the table, if any required column is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{table}: missing required column(s) {missing}")
