"""Cutting lineage through tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from citelens.session import new_work_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored_without_shuffles(df: DataFrame, label: str) -> DataFrame:
    """:func:`stored`, with the shuffle files that the write needed removed at
    once instead of some time later. For steps that shuffle much, and whose
    ``df`` isn't used again."""
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, None)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return stored(df, label)
    finally:
        conf.unset(SHUFFLE_CLEANUP) if before is None else conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    What follows reads files that every executor reaches, so a lost executor
    costs only the tasks it was running. The files stay until that folder is
    cleared.
    """
    spark = df.sparkSession
    path = new_work_path(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
