"""First-year citation totals over a stream of citation files.

Citation rows arrive as Parquet files in a folder; articles are a static
table. Each micro-batch is cleaned and joined to the eligible cohort, and a
streaming aggregate keyed by ``arxiv_id`` keeps the window summary of every
cited article in the state store (sums, flags and the earliest in-window
row: all of them update in place, so late rows and rows out of date order
still count; no watermark drops anything). The state grows with the number
of cited articles, not with the rows.

The cohort (checked eligible articles) is written below ``<output>/cohort``
once per start and joined from there. Its stored size is measured: up to
``broadcast_bytes`` it is broadcast, so each micro-batch is joined where it
was read, and the aggregate combines an article's rows within each task
before its shuffle; a hot article then costs one record per task. A larger
cohort is joined by shuffling on ``arxiv_id``; adaptive execution does not
re-plan micro-batches, so there an article holding a large share of one
micro-batch's rows meets in one join task, and ``files_per_batch`` bounds a
micro-batch, and with it that task. :func:`first_year_stream_to_store`
avoids that bound for large cohorts by merging each micro-batch into a
citation store with the batch plan.

Output: in update mode each micro-batch writes only the articles it
changed, appended under ``<output>/updates/batch_id=<n>``. A batch re-run after
a failure writes the same rows again under the same id, so
:func:`read_stream_totals`, which takes each article's row from its latest
batch, gives the same table either way. Every ``COMPACTED_BATCHES`` batches the
latest rows are written together below ``<output>/compacted``, and readers need
only that copy and the updates after it; older updates can be removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citelens.plans import citations as cz
from citelens.plans.incremental import CitationStore
from citelens.schemas import CITATIONS
from citelens.session import path_bytes, path_exists, settings
from citelens.sources.sinks import write_parquet

CITATIONS_DDL = ", ".join(f"{c} {t}" for c, t in CITATIONS.items())

# Largest stored cohort (compressed Parquet bytes) that is broadcast to the
# stream's tasks: a few million articles' ids and dates, some hundreds of MB
# once built into each executor's hash table.
BROADCAST_BYTES = 64 * 1024**2

# Every state partition writes its files in every micro-batch, however few rows
# it got, so a partition is there for about so many articles.
ARTICLES_PER_PARTITION = 100_000

# The update log is compacted after so many micro-batches.
COMPACTED_BATCHES = 50


def stored_cohort(
    spark: SparkSession, articles: DataFrame, output: str, broadcast_bytes: int = BROADCAST_BYTES
) -> tuple[DataFrame, bool]:
    """Write the checked cohort's join keys below ``<output>/cohort`` and
    read them back, hinted for broadcast when the stored copy is at most
    ``broadcast_bytes``; also return whether it was."""
    stored = write_parquet(
        cz.cohort_of(articles).select("arxiv_id", "preprint_date", "publication_date"),
        f"{output.rstrip('/')}/cohort/{uuid.uuid4().hex}",
    )
    keys = spark.read.parquet(stored)
    small = path_bytes(spark, stored) <= broadcast_bytes
    return (F.broadcast(keys) if small else keys), small


def state_partitions(spark: SparkSession, articles: int) -> int:
    """Partitions for the state of so many articles: one for every core at
    least, and no more than the session's shuffles have. A checkpoint keeps the
    number it was started with."""
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(most, max(spark.sparkContext.defaultParallelism, -(-articles // ARTICLES_PER_PARTITION)))


def first_year_stream(
    spark: SparkSession,
    articles: DataFrame,
    source: str,
    checkpoint: str,
    output: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> StreamingQuery:
    """Start the stream over the citation files in ``source``.

    ``available_now`` processes what is there and stops (restart it to pick
    up later files); otherwise it runs with ``processing_time`` triggers.
    An output belongs to one checkpoint: batch ids of a new checkpoint start
    again at 0, and older totals would win over its own, so that is refused.
    """
    updates = f"{output.rstrip('/')}/updates"
    if path_exists(spark, updates) and not path_exists(spark, f"{checkpoint.rstrip('/')}/metadata"):
        raise ValueError(f"{output} holds totals of another checkpoint; give the new checkpoint {checkpoint} an output of its own")
    reader = spark.readStream.schema(CITATIONS_DDL)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)
    # The checked cohort is written once per run and read back, so each
    # micro-batch joins a stored table instead of re-running the article
    # checks and grouping.
    keys, _ = stored_cohort(spark, articles, output, broadcast_bytes)
    days = (
        cz.clean_citations(stream)
        .join(keys, "arxiv_id")
        .withColumns({"pre": cz.in_preprint_year(), "post": cz.in_postprint_year()})
    )
    summary = cz.window_summary(days)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{updates}/batch_id={batch_id}")
        if (batch_id + 1) % COMPACTED_BATCHES == 0:
            compact_updates(batch.sparkSession, output, batch_id)

    writer = summary.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    # The query copies the session's settings when it starts.
    with settings(spark, {"spark.sql.shuffle.partitions": str(state_partitions(spark, keys.count()))}):
        return writer.start()


def first_year_stream_to_store(
    spark: SparkSession,
    articles: DataFrame,
    source: str,
    checkpoint: str,
    store_folder: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream over ``source``, merging each micro-batch into a
    :class:`~citelens.plans.incremental.CitationStore` at ``store_folder``.

    For cohorts too large to broadcast. Each micro-batch runs the batch
    plan: its rows are collapsed per article day before they are shuffled,
    so a hot article costs at most its distinct citation days whatever the
    micro-batch size, and only the articles it cites are written. The checkpoint folder and micro-batch id together
    are the store's batch id, so a micro-batch re-run after a failure is
    skipped, while a stream started with a new checkpoint over the same
    store is not mistaken for the old one. A new checkpoint reads the
    source folder from its start, so give it only files the store has not
    merged yet. Read the table with ``CitationStore(spark, store_folder).table``.
    """
    reader = spark.readStream.schema(CITATIONS_DDL)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)
    store = CitationStore(spark, store_folder)
    keys, _ = stored_cohort(spark, articles, store_folder, broadcast_bytes=-1)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        store.apply(articles, batch, f"{checkpoint.rstrip('/')}#{batch_id}", cohort=keys)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def latest_updates(spark: SparkSession, output: str) -> DataFrame | None:
    """``arxiv_id``, ``batch_id`` and ``s``, the latest summary of every
    article in the update log; None before the first update."""
    folder = output.rstrip("/")
    if not path_exists(spark, f"{folder}/updates"):
        return None
    updates = spark.read.schema(f"{cz.SUMMARY_SCHEMA}, batch_id bigint").parquet(f"{folder}/updates")
    summary = F.struct(*[c for c in updates.columns if c not in ("arxiv_id", "batch_id")])
    rows = updates.select("arxiv_id", "batch_id", summary.alias("s"))
    if path_exists(spark, f"{folder}/compacted/log"):
        last = spark.read.parquet(f"{folder}/compacted/log").orderBy(F.desc("batch_id")).first()
        rows = rows.where(F.col("batch_id") > last["batch_id"]).unionByName(spark.read.parquet(last["path"]))
    return rows.groupBy("arxiv_id").agg(F.max("batch_id").alias("batch_id"), F.max_by("s", "batch_id").alias("s"))


def compact_updates(spark: SparkSession, output: str, batch_id: int) -> None:
    """Write the latest summaries up to ``batch_id`` together. Readers see the
    copy once its line is in the log, so a run that stops before changes nothing."""
    folder = f"{output.rstrip('/')}/compacted"
    path = write_parquet(latest_updates(spark, output), f"{folder}/{uuid.uuid4().hex}")
    entry = spark.createDataFrame([(batch_id, path)], "batch_id bigint, path string")
    write_parquet(entry.coalesce(1), f"{folder}/log", mode="append")


def read_stream_totals(spark: SparkSession, articles: DataFrame, output: str) -> DataFrame:
    """The first-year table as of the last written micro-batch: each
    article's latest summary row, attached to the whole cohort."""
    latest = latest_updates(spark, output)
    summary = spark.createDataFrame([], cz.SUMMARY_SCHEMA) if latest is None else latest.select("arxiv_id", "s.*")
    return cz.finish(cz.cohort_of(articles), summary)


def write_stream_totals(
    spark: SparkSession, articles: DataFrame, output: str, path: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write the first-year table as of the last micro-batch to ``path``
    (one row per eligible article, ranked) and return the stored copy.

    The update log stays as it is; run this whenever a resolved table is
    needed, e.g. after each ``available_now`` run.
    """
    stored = write_parquet(cz.ranked(read_stream_totals(spark, articles, output)), path, mode)
    return spark.read.parquet(stored)
