"""A join for tables in which one key can hold a large share of the rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARES = 10_000


def spread_join(
    rows: DataFrame, keyed: DataFrame, on: Mapping[str, str], size: str | None = None, shares: int = SHARES
) -> DataFrame:
    """Inner join of many ``rows`` to ``keyed``, which has one row per key.

    ``on`` maps key columns of ``rows`` to those of ``keyed``; null matches
    null. A key with more than one in ``shares`` of all rows is frequent: its
    rows are dealt by their number into pieces of about that size, and its row
    of ``keyed`` is repeated for every piece, so as many tasks join it as its
    size needs. All other keys are joined once. There can be ``shares``
    frequent keys at most, so their list is broadcast.

    The number of rows of each key is the column ``size`` of ``keyed``, if it
    has one, and is counted otherwise. ``rows`` should come from a scan or a
    stored table without a shuffle in between, so that a task that runs again
    deals them in the same way. Returns the columns of ``rows`` and those of
    ``keyed`` that aren't keys.
    """
    keys = [f"_on{i}" for i in range(len(on))]
    copies = keyed.select(
        *[F.col(f"`{b}`").alias(k) for k, b in zip(keys, on.values())],
        *[F.col(f"`{c}`") for c in keyed.columns if c not in on.values()],
    )
    if size:
        counts = copies.select(*keys, F.col(f"`{size}`").alias("_rows"))
    else:
        counts = rows.groupBy(*[F.col(f"`{a}`").alias(k) for k, a in zip(keys, on)]).agg(F.count("*").alias("_rows"))
    share = F.col("_rows") * shares / counts.agg(F.sum("_rows")).scalar()
    frequent = counts.where(share > 1).select(*[F.col(k).alias(f"{k}f") for k in keys], F.ceil(share).alias("_pieces"))

    def with_pieces(df: DataFrame, names: list[str]) -> DataFrame:
        same = [F.col(f"`{a}`").eqNullSafe(F.col(f"{k}f")) for a, k in zip(names, keys)]
        found = df.join(F.broadcast(frequent), same, "left").drop(*[f"{k}f" for k in keys])
        return found.withColumn("_pieces", F.coalesce("_pieces", F.lit(1)))

    number = F.xxhash64(F.monotonically_increasing_id())
    dealt = with_pieces(rows.withColumn("_number", number), list(on)).withColumn("_piece", F.pmod("_number", "_pieces"))
    copies = with_pieces(copies, keys).withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_pieces") - 1)))
    same = [F.col(f"`{a}`").eqNullSafe(F.col(k)) for k, a in zip(keys, on)]
    joined = dealt.drop("_number", "_pieces").join(copies.drop("_pieces"), [*same, F.col("_piece") == F.col("_copy")])
    return joined.drop("_piece", "_copy", *keys)
