"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column) -> Column:
    """A floating NaN becomes null; everything else is unchanged."""
    return F.when(~F.isnan(value), value)


def pseudo_h(p: Column, mcs: Column, coefficient: float = 0.54) -> Column:
    """``coefficient * sqrt(p * mcs)``; null if an input is null or NaN, or
    if the product is negative. Not rounded."""
    product = nan_to_null(p) * nan_to_null(mcs)
    return F.when(product >= 0, F.lit(coefficient) * F.sqrt(product))


def text_to_long(text: Column) -> Column:
    """Whole numbers written as text, also as ``1.0``, to ``bigint``.

    Goes through a wide decimal so that large ids keep every digit. A
    fraction is truncated toward zero. Text that is not a number gives null.
    """
    return text.try_cast("decimal(38,10)").try_cast("bigint")
