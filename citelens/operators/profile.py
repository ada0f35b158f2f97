"""Column profile: name, position, type and non-null count per column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``column, position, type, non_null``.

    ``type`` is Spark's type name (``string``, ``bigint``, ``double``).
    A floating NaN counts as missing. All counts come from one aggregate,
    a single pass with partial aggregation; the result is as small as the
    schema.
    """
    fields = df.schema.fields
    counts = []
    for i, field in enumerate(fields):
        col = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (DoubleType, FloatType)):
            col = F.when(~F.isnan(col), col)
        counts.append(F.count(col).alias(f"c{i}"))
    totals = df.agg(*counts)
    rows = F.array(
        *[
            F.struct(
                F.lit(field.name).alias("column"),
                F.lit(i + 1).alias("position"),
                F.lit(field.dataType.simpleString()).alias("type"),
                F.col(f"c{i}").alias("non_null"),
            )
            for i, field in enumerate(fields)
        ]
    )
    return totals.select(F.inline(rows)).select("column", "position", "type", "non_null")
