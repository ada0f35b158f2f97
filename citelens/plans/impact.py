"""Pseudo h-index of authors and its distribution.

``pseudo_h = 0.54 * sqrt(p * mcs)`` from an author's publication count
``p`` and mean citation score ``mcs``, under full or fractional counting.
The distribution is summarised by the exact median and the population
standard deviation of all values, and shown as a histogram of the values
at most two standard deviations (``x <= 2 * sd``, not ``mean + 2 * sd``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citelens.functions.checks import require_columns
from citelens.functions.numbers import nan_to_null, pseudo_h
from citelens.operators.histogram import equal_width_histogram
from citelens.operators.order_stats import approx_median, exact_median
from citelens.plans.authors import analysis_columns
from citelens.plans.citations import clean_articles, clean_citations
from citelens.schemas import IMPACT

COEFFICIENT = 0.54
TRIM_SDS = 2.0


def pseudo_h_index(impact: DataFrame, coefficient: float = COEFFICIENT) -> DataFrame:
    """One row per impact row: ``cluster_id`` (the author id), ``p`` and
    ``mcs`` with NaN read as null, and ``pseudo_h``, null when an input is
    missing or ``p * mcs`` is negative. The row stays either way."""
    require_columns(impact, IMPACT, "impact")
    p, mcs = nan_to_null(F.col("p").cast("double")), nan_to_null(F.col("mcs").cast("double"))
    return impact.select(
        F.col("pub_set_no1").cast("bigint").alias("cluster_id"),
        p.alias("p"),
        mcs.alias("mcs"),
        pseudo_h(p, mcs, coefficient).alias("pseudo_h"),
    )


def spread(scores: DataFrame, k: float = TRIM_SDS) -> DataFrame:
    """One row: ``n``, population ``stddev`` and ``threshold = k * stddev``
    over the non-null ``pseudo_h``; null statistics when there are none."""
    return scores.agg(
        F.count("pseudo_h").alias("n"), F.stddev_pop("pseudo_h").alias("stddev")
    ).withColumn("threshold", F.lit(k) * F.col("stddev"))


def pseudo_h_trimmed(scores: DataFrame, k: float = TRIM_SDS) -> DataFrame:
    """Rows with non-null ``pseudo_h <= threshold``. The threshold is a
    scalar subquery: computed once by a partial aggregate and compared in
    the scan of the scores, with no join."""
    threshold = spread(scores, k).select("threshold").scalar()
    return scores.where(F.col("pseudo_h") <= threshold).select("cluster_id", "p", "mcs", "pseudo_h")


def pseudo_h_summary(scores: DataFrame, k: float = TRIM_SDS) -> DataFrame:
    """One row: ``n, median, stddev, threshold, kept``.

    The median is exact (the mean of the two middle values for even ``n``)
    and is found by narrowing passes that never gather the column into one
    task; ``kept`` counts the values ``<= threshold``.
    """
    _, median = exact_median(scores, "pseudo_h")
    stats = spread(scores, k)
    threshold = stats.select("threshold").scalar()
    kept = scores.agg(F.count(F.when(F.col("pseudo_h") <= threshold, 1)).alias("kept"))
    return stats.select(
        "n",
        F.lit(median).cast("double").alias("median"),
        "stddev",
        "threshold",
        kept.scalar().alias("kept"),
    )


def impact_distribution(scores: DataFrame, bins: int = 100, k: float = TRIM_SDS) -> DataFrame:
    """Histogram of the trimmed ``pseudo_h``.

    The histogram reads its values twice (range, then bins) and the trim
    reads the scores twice (spread, then rows); the trimmed values are
    checkpointed once in between, so the scores are not recomputed four
    more times.
    """
    trimmed = pseudo_h_trimmed(scores, k).select("pseudo_h").checkpoint()
    return equal_width_histogram(trimmed, "pseudo_h", bins)


def pseudo_h_approx_median(scores: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """``n`` and a sketch median whose rank is within ``relative_error * n``
    of the middle, for author tables too large for an exact median."""
    return approx_median(scores, "pseudo_h", relative_error)


def author_h_index(articles: DataFrame, citations: DataFrame, authorships: DataFrame) -> DataFrame:
    """The h-index of every author over the delivered articles, next to the
    pseudo h-index formula on the same articles.

    All articles count, eligible or not, with all their usable citation days.
    An article belongs to the authors of the rows with its DOI, whatever its
    case. Returns ``cluster_id``, ``articles``, ``citations``, ``h_index`` (the
    largest ``h`` for which ``h`` articles have ``h`` citations or more) and
    ``pseudo_h``, null if the citations add up to less than 0.

    The index comes from how many of an author's articles have each number of
    citations: it is the largest of ``min(c, articles with c or more)``. So an
    author costs at most one row for every different number, however many
    articles there are.
    """
    cited = clean_citations(citations).groupBy("arxiv_id").agg(F.sum("cit").alias("c"))
    owned = clean_articles(articles).select("arxiv_id", "doi").where("arxiv_id is not null and doi is not null").distinct()
    totals = owned.join(cited, "arxiv_id", "left").withColumn("c", F.coalesce("c", F.lit(0)))
    people = analysis_columns(authorships).where("doi_code is not null and cluster_id is not null")
    people = people.select(F.lower("doi_code").alias("doi"), "cluster_id").distinct()
    counts = people.join(totals, "doi").groupBy("cluster_id", "c").agg(F.count_distinct("arxiv_id").alias("n"))
    as_cited = Window.partitionBy("cluster_id").orderBy(F.desc("c")).rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum(F.col("c") * F.col("n"))
    return counts.withColumn("reached", F.least("c", F.sum("n").over(as_cited))).groupBy("cluster_id").agg(
        F.sum("n").alias("articles"),
        total.alias("citations"),
        F.greatest(F.max("reached"), F.lit(0)).cast("bigint").alias("h_index"),
        F.when(total >= 0, F.lit(COEFFICIENT) * F.sqrt(total)).alias("pseudo_h"),
    )


def run_impact_job(impact: DataFrame, out_path: str, mode: str = "errorifexists") -> DataFrame:
    """Write the pseudo h-index table and return the stored copy."""
    from citelens.sources.sinks import write_parquet

    return impact.sparkSession.read.parquet(write_parquet(pseudo_h_index(impact), out_path, mode))
