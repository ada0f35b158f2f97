"""The de-duplicated author table over a stream of author files.

Author rows arrive as Parquet files. Each micro-batch is cut to the
thirteen analysis columns and de-duplicated against every row seen so far
(streaming ``dropDuplicates`` over all thirteen columns; the seen rows
live in the state store, partitioned by the shuffle), and new distinct rows
are appended to a Parquet file sink. The sink's commit log makes each
batch's output visible exactly once, so a restart from the checkpoint
neither loses nor repeats rows. State grows with the distinct author rows, so
it is kept in RocksDB, on disk and in a bounded share of memory, and not on the
heap. A checkpoint that was started with another state store keeps that one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from citelens.plans.authors import analysis_columns
from citelens.schemas import AUTHOR_COLUMNS
from citelens.session import path_exists

STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def authorship_dedup_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    output: str,
    schema: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream over the author files in ``source``. ``schema`` is
    the files' DDL schema (default: the thirteen analysis columns)."""
    ddl = schema or ", ".join(f"{c} {t}" for c, t in AUTHOR_COLUMNS.items())
    reader = spark.readStream.schema(ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    distinct = analysis_columns(reader.parquet(source)).dropDuplicates()
    writer = (
        distinct.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", output)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    # The query copies the session's settings when it starts.
    before = {name: spark.conf.get(name, None) for name in STATE_CONF}
    try:
        for name, value in STATE_CONF.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def read_dedup_table(spark: SparkSession, output: str) -> DataFrame:
    """The de-duplicated table as committed by the stream so far (empty,
    with the thirteen columns, before the first commit)."""
    if not path_exists(spark, f"{output.rstrip('/')}/_spark_metadata"):
        return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in AUTHOR_COLUMNS.items()))
    return spark.read.parquet(output)
