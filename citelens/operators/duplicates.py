"""Duplicate and repeated-key audits.

Rows are equal when every column is equal, null equal to null and text
compared exactly. All of these aggregate before they shuffle: copies of a
row collapse into one (row, count) pair in the task that reads them, so a
row repeated a billion times costs one shuffled record, not a billion.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelens.operators.joins import spread_join

# Groups are cut into pieces of this many copies, and the pieces spread over tasks.
EXPANSION_PIECE = 100_000


def duplicate_summary(df: DataFrame) -> DataFrame:
    """One row: ``rows``, ``distinct_rows`` and ``surplus = rows - distinct_rows``."""
    groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(
        F.count("*").alias("_copies")
    )
    totals = groups.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows"),
        F.count("*").alias("distinct_rows"),
    )
    return totals.select(
        "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("surplus")
    )


def duplicate_copies(df: DataFrame, count_column: str = "copies") -> DataFrame:
    """Every copy of each row that occurs ``k >= 2`` times, with ``k``.

    The groups are found with a partial aggregate and then written out
    ``k`` times by :func:`expand_rows`, so no task holds or emits more
    than a bounded piece of one group.
    """
    groups = (
        df.groupBy(*[F.col(f"`{c}`") for c in df.columns])
        .agg(F.count("*").alias(count_column))
        .where(F.col(count_column) > 1)
    )
    return expand_rows(groups, count_column)


def expand_rows(
    df: DataFrame, count_column: str, piece: int = EXPANSION_PIECE
) -> DataFrame:
    """Repeat each row ``count_column`` times, keeping the column.

    Each row is first cut into pieces of ``piece`` copies; the pieces are
    spread over the shuffle partitions (a fixed count, which adaptive
    execution keeps) and expanded there, so a group holding a third of all
    rows is written by many tasks.
    """
    n = F.col(count_column)
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = (
        df.where(n > 0)
        .select("*", F.explode(F.sequence(F.lit(0), ((n - 1) / piece).cast("bigint"))).alias("_piece"))
        .repartition(partitions, F.xxhash64(*[F.col(f"`{c}`") for c in df.columns], F.col("_piece")))
    )
    size = F.least(F.lit(piece), n - F.col("_piece") * piece).cast("int")
    return pieces.select(
        *[F.col(f"`{c}`") for c in df.columns],
        F.explode(F.array_repeat(F.lit(0), size)).alias("_copy"),
    ).drop("_copy")


def repeated_keys(
    df: DataFrame,
    keys: Mapping[str, Column] | list[str],
    count_column: str,
) -> DataFrame:
    """Rows whose key occurs in two or more rows, with the key's row count.

    ``keys`` are column names, or a mapping of helper names to key
    expressions (for keys such as ``lower(arxiv_id)``). Null keys form one
    group. Key counts come from a partial aggregate; the rows are matched
    back to the repeated keys with a join that deals the rows of a frequent
    key over as many tasks as they need.
    """
    if not isinstance(keys, Mapping):
        keys = {k: F.col(f"`{k}`") for k in keys}
    names = [f"_key{i}" for i in range(len(keys))]
    keyed = df.select("*", *[expr.alias(n) for n, expr in zip(names, keys.values())])
    counts = (
        keyed.groupBy(*names)
        .agg(F.count("*").alias(count_column))
        .where(F.col(count_column) > 1)
    )
    return spread_join(keyed, counts, {n: n for n in names}, count_column).select(
        *[F.col(f"`{c}`") for c in df.columns], F.col(count_column)
    )
