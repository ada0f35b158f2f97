"""The first-year citation table over two streams of CSV deliveries.

Files of articles and of citations arrive one after another, in any order, each
with its own column order. The streams carry file names only; every micro-batch
reads its files with the batch reader, which binds columns by each file's header.

A citation may arrive before its article. So a micro-batch joins its citations
to all articles known by then, and its new articles to all earlier citations:
each citation meets its article once, when the later of the two arrives. What
they add is merged into a :class:`~citelens.plans.incremental.CitationStore`.

Layout below the output folder: ``articles/`` and ``citations/`` hold what was
delivered, citations summed per article and day; ``received/`` names the part
that each micro-batch wrote; ``store/`` is the citation store. A part counts once
it is named, and the store takes a micro-batch once, so one that is run again
after a failure neither loses rows nor counts them twice.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citelens.plans import citations as cz
from citelens.plans.incremental import CitationStore
from citelens.session import path_exists
from citelens.sources.csv import NULL_MARKERS, read_csv_table
from citelens.sources.sinks import write_parquet

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
RECEIVED_SCHEMA = "table string, batch_id bigint, path string"
FILES_PER_BATCH = 1000


class Deliveries:
    """Articles and citations received so far, and the citation table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.store = CitationStore(spark, f"{self.folder}/store")

    def _received(self, table: str) -> dict[int, str]:
        """The part of every micro-batch that delivered rows of ``table``."""
        log = f"{self.folder}/received"
        if not path_exists(self.spark, log):
            return {}
        rows = self.spark.read.schema(RECEIVED_SCHEMA).parquet(log).where(F.col("table") == table)
        return {row["batch_id"]: row["path"] for row in rows.collect()}

    def _receive(self, table: str, batch_id: int, files: list[str]) -> None:
        if not files or batch_id in self._received(table):
            return
        rows = read_csv_table(self.spark, files, table, null_markers=NULL_MARKERS)
        if table == "citations":
            rows = cz.article_days(cz.clean_citations(rows)).drop("rows")
        path = write_parquet(rows, f"{self.folder}/{table}/{uuid.uuid4().hex}")
        entry = self.spark.createDataFrame([(table, batch_id, path)], RECEIVED_SCHEMA)
        write_parquet(entry.coalesce(1), f"{self.folder}/received", mode="append")

    def _summary(self, articles: list[str], citations: list[str]) -> DataFrame:
        """What the citations of some parts add to the articles of others. They
        were summed per day when they came, so they are not grouped by day again."""
        read = self.spark.read.parquet
        return cz.window_summary(cz.in_cohort(read(*citations), cz.cohort_of(read(*articles))))

    def apply(self, batch_id: int, article_files: list[str], citation_files: list[str]) -> None:
        """Take the files of one micro-batch into the table."""
        self._receive("articles", batch_id, article_files)
        self._receive("citations", batch_id, citation_files)
        articles, citations = self._received("articles"), self._received("citations")
        earlier = [path for batch, path in citations.items() if batch < batch_id]
        meetings = []
        if batch_id in citations and articles:
            meetings.append((list(articles.values()), [citations[batch_id]]))
        if batch_id in articles and earlier:
            meetings.append(([articles[batch_id]], earlier))
        found = [self._summary(*parts) for parts in meetings]
        if found:
            self.store.merge(cz.merged_summaries(reduce(DataFrame.unionByName, found)), str(batch_id))

    def table(self) -> DataFrame:
        """The first-year citation table of everything received, one row for
        each eligible article."""
        parts = self._received("articles").values()
        if not parts:
            raise ValueError(f"{self.folder}: no articles received yet")
        return self.store.table(self.spark.read.parquet(*parts))


def first_year_stream_from_csv(
    spark: SparkSession,
    articles: str,
    citations: str,
    checkpoint: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream over the CSV files in the folders ``articles`` and
    ``citations``, keeping :class:`Deliveries` at ``output``.

    Takes what is there and stops, or goes on with triggers of
    ``processing_time``. A micro-batch reads up to ``files_per_batch`` files of
    each folder. A file without a required column stops the stream. An output
    belongs to one checkpoint; another one is refused.
    """
    if path_exists(spark, f"{output.rstrip('/')}/received") and not path_exists(spark, f"{checkpoint.rstrip('/')}/metadata"):
        raise ValueError(f"{output} holds deliveries of another checkpoint; give the new checkpoint {checkpoint} an output of its own")

    def names(table: str, folder: str) -> DataFrame:
        # Only paths are selected, so the contents are not read here.
        files = spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
        return files.load(folder).select(F.lit(table).alias("table"), "path")

    deliveries = Deliveries(spark, output)

    def take(batch: DataFrame, batch_id: int) -> None:
        files = batch.collect()
        deliveries.apply(batch_id, *[[f["path"] for f in files if f["table"] == table] for table in ("articles", "citations")])

    writer = names("articles", articles).union(names("citations", citations)).writeStream
    writer = writer.option("checkpointLocation", checkpoint).foreachBatch(take)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()
