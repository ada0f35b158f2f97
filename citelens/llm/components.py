"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelens.llm.storage import stored


def roots(links: DataFrame) -> DataFrame:
    """``id, root`` of every id in a link, but for the roots themselves:
    ``root`` is the smallest id that links lead to.

    ``links`` has the columns ``a`` and ``b``. Each round hangs the neighbours
    of every id on the smallest of them, first the larger and then the smaller
    ones, until every id hangs on its root. The number of rounds grows with the
    logarithm of the component size, not with the length of its paths, and no
    component is gathered anywhere. Each round is a stored table.
    """
    known = links.where("a != b").select(F.greatest("a", "b").alias("above"), F.least("a", "b").alias("below"))
    known = stored(known.distinct(), "links")
    while True:
        both = known.unionByName(known.select(F.col("below").alias("above"), F.col("above").alias("below")))
        least = both.groupBy(F.col("above").alias("below")).agg(F.min("below").alias("met"))
        least = least.select("below", F.least("below", "met").alias("least"))
        larger = stored(known.join(least, "below").select("above", F.col("least").alias("below")).distinct(), "links")

        least = larger.groupBy("above").agg(F.min("below").alias("least"))
        ends = [F.struct(F.col(end).alias("above"), F.col("least").alias("below")) for end in ("above", "below")]
        hung = larger.join(least, "above").select(F.inline(F.array(*ends))).where("above != below")
        hung = stored(hung.distinct(), "links")
        if hung.count() == known.count() and hung.join(known, ["above", "below"], "left_anti").isEmpty():
            return hung.select(F.col("above").alias("id"), F.col("below").alias("root"))
        known = hung
