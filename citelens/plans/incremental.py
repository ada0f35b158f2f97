"""First-year citation totals maintained batch by batch.

Instead of recomputing from every citation row, a store keeps one window
summary row per cited eligible article (both window totals, the in-window
flag and the earliest in-window row with a DOI). Each arriving batch of raw
citation rows is summarised with the same plan as the full job and stored
beside the others; merged by ``arxiv_id``, they equal the full job's.

Layout below the store folder:

- ``parts/<id>/``: summaries of one or more batches, never changed after they
  are written. A batch writes only the articles that it cites. When
  ``MERGED_PARTS`` parts of one level are there, they are merged into one of
  the next, so a batch doesn't rewrite the table, an article is rewritten once
  a level, and the number of parts grows with the logarithm of the batches;
- ``ledger/``: one small Parquet file per applied batch, naming the batch and
  the parts that make up the table from then on. A batch already in the ledger
  is skipped, so re-applying it changes nothing, and a part written by a run
  that stopped before its ledger entry is simply never read.

Reading merges the parts (sums add, flags OR, earliest rows take the minimum)
with a partial aggregate. Parts that a later one replaced stay until someone
removes them; :meth:`CitationStore.replaced` names them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from citelens.plans import citations as cz
from citelens.session import path_exists
from citelens.sources.sinks import write_parquet

LEDGER_SCHEMA = "sequence bigint, batch_id string, parts array<struct<level: int, path: string>>"

MERGED_PARTS = 8  # so many parts of a level become one


class CitationStore:
    """A folder holding the first-year citation summary and its ledger."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _ledger(self) -> DataFrame:
        path = f"{self.folder}/ledger"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(path)

    def _latest(self) -> Row | None:
        """The entry of the batch merged last."""
        return self._ledger().orderBy(F.desc("sequence")).first()

    def applied(self) -> DataFrame:
        """``sequence`` and ``batch_id`` of every merged batch."""
        return self._ledger().select("sequence", "batch_id")

    def summary(self) -> DataFrame | None:
        """The window summary of all merged batches, one row per article."""
        latest = self._latest()
        return self._merged([part["path"] for part in latest["parts"]]) if latest else None

    def replaced(self) -> DataFrame:
        """``path`` of every part that the table no longer reads."""
        latest = self._latest()
        parts = self._ledger().select(F.explode("parts").alias("part")).select("part.path").distinct()
        return parts.where(~F.col("path").isin([part["path"] for part in latest["parts"]])) if latest else parts

    def _merged(self, paths: list[str]) -> DataFrame:
        parts = self.spark.read.schema(cz.SUMMARY_SCHEMA).parquet(*paths)
        return parts if len(paths) == 1 else cz.merged_summaries(parts)

    def _write(self, summary: DataFrame) -> str:
        return write_parquet(summary, f"{self.folder}/parts/{uuid.uuid4().hex}")

    def apply(
        self, articles: DataFrame, batch: DataFrame, batch_id: str, cohort: DataFrame | None = None
    ) -> bool:
        """Merge one batch of raw citation rows; False if it was applied before.

        ``cohort`` may give the checked cohort's ``arxiv_id``,
        ``preprint_date`` and ``publication_date`` (as stored once by a
        caller that applies many batches); by default it is derived from
        ``articles``.
        """
        if cohort is None:
            cohort = cz.cohort_of(articles)
        return self.merge(cz.window_summary(cz.cohort_days(cohort, cz.clean_citations(batch))), batch_id)

    def merge(self, incoming: DataFrame, batch_id: str) -> bool:
        """Merge the window summary of one batch; False if it was merged before."""
        if not self._ledger().where(F.col("batch_id") == batch_id).isEmpty():
            return False
        latest = self._latest()
        parts = [tuple(part) for part in latest["parts"]] if latest else []
        parts.append((0, self._write(incoming)))
        while len(same := [path for level, path in parts if level == parts[-1][0]]) >= MERGED_PARTS:
            parts = [*parts[: -len(same)], (parts[-1][0] + 1, self._write(self._merged(same)))]
        entry = self.spark.createDataFrame([((latest["sequence"] if latest else 0) + 1, batch_id, parts)], LEDGER_SCHEMA)
        write_parquet(entry.coalesce(1), f"{self.folder}/ledger", mode="append")
        return True

    def table(self, articles: DataFrame) -> DataFrame:
        """The first-year citation table as of the applied batches."""
        summary = self.summary()
        if summary is None:
            summary = self.spark.createDataFrame([], cz.SUMMARY_SCHEMA)
        return cz.finish(cz.cohort_of(articles), summary)

