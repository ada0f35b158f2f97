"""First-year citation counts of preprints.

For articles that were preprints for at least a year and were published by
a cutoff date, count the citations each received in its first year as a
preprint and in its first year after publication; uncited articles get 0.

Windows (both bounds inclusive):

- preprint year: ``cit_day <= window_days``, the offset as delivered, with
  no lower bound, so citations dated before posting count;
- postprint year: ``0 <= date - publication_date <= window_days``.

One citation day can count in both windows.

Plan. The citation table is by far the largest, and one article can hold a
large share of its rows. Before anything is shuffled by article, repeated
rows of one article, day, offset and DOI are collapsed by a partial
aggregate (:func:`article_days`), so an article's rows shrink to at most
its distinct citation days; then one left join from the cohort and one
grouped aggregate on that join's partitioning give every window total, the
window flags and the DOI choice together, zero rows included, instead of
one pass per window. The cohort is never forced into
a broadcast, as it grows with the data; adaptive execution broadcasts it
when its measured size is small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelens.functions.checks import fail_if, require_columns
from citelens.functions.dates import iso_date
from citelens.operators.histogram import equal_width_histogram
from citelens.operators.joins import spread_join
from citelens.schemas import ARTICLE_CITATION_COLUMNS, ARTICLES, CITATIONS

WINDOW_DAYS = 365
MIN_PREPRINT_DAYS = 365
PUBLISHED_BY = "2016-12-31"


def clean_articles(articles: DataFrame) -> DataFrame:
    """Typed, normalised articles.

    ``arxiv_id`` and ``doi`` lower-cased (not trimmed), dates parsed from
    ISO text with any time of day dropped, ``preprint_days`` truncated
    toward zero. A null or non-finite ``preprint_days`` or a date that is
    not ISO text stops the job. The check travels inside every cleaned
    value of the row, so whichever of them a later step reads, the whole
    row has been checked; no row is dropped silently.
    """
    require_columns(articles, ARTICLES, "articles")
    days = F.col("preprint_days").cast("double")
    preprint = iso_date(F.col("preprint_date"))
    published = iso_date(F.col("publication_date"))
    problem = (
        F.when(days.isNull(), F.lit("preprint_days is null"))
        .when(F.isnan(days) | (F.abs(days) == float("inf")), F.lit("preprint_days is not a finite number"))
        .when(preprint.isNull(), F.lit("preprint_date is not an ISO date"))
        .when(published.isNull(), F.lit("publication_date is not an ISO date"))
    )
    message = F.concat(
        F.lit("articles: "), problem, F.lit(" (arxiv_id "), F.coalesce(F.col("arxiv_id"), F.lit("null")), F.lit(")")
    )
    bad = problem.isNotNull()
    return articles.select(
        F.lower("arxiv_id").alias("arxiv_id"),
        F.lower("doi").alias("doi"),
        F.col("srcid").cast("string").alias("srcid"),
        fail_if(bad, message, preprint).alias("preprint_date"),
        fail_if(bad, message, published).alias("publication_date"),
        fail_if(bad, message, days.cast("bigint")).alias("preprint_days"),
        F.col("pre_publication_n_cit").cast("bigint").alias("pre_publication_n_cit"),
        F.col("post_publication_n_cit").cast("bigint").alias("post_publication_n_cit"),
    )


def clean_citations(citations: DataFrame) -> DataFrame:
    """Citation days usable for windows.

    ``arxiv_id`` lower-cased, ``doi`` as given, ``date`` parsed (time of day
    dropped); rows with a null date or null ``cit_day`` are removed, repeats
    stay, a null ``cit`` stays null. Date text that is not an ISO date
    stops the job, on any row.

    Each date is parsed once: rows with an offset parse (and check) it in
    the projection; rows without one only have it checked in the filter
    that drops them. Rows without date text are dropped on the raw column,
    a filter the Parquet scan can use.
    """
    require_columns(citations, CITATIONS, "citations")
    text = F.col("date")
    parsed = iso_date(text)
    message = F.concat(
        F.lit("citations: date is not an ISO date: '"), text,
        F.lit("' (arxiv_id "), F.coalesce(F.col("arxiv_id"), F.lit("null")), F.lit(")"),
    )
    has_offset = F.col("cit_day").isNotNull()
    return citations.where(text.isNotNull() & (has_offset | fail_if(parsed.isNull(), message, F.lit(False)))).select(
        F.lower("arxiv_id").alias("arxiv_id"),
        F.col("doi"),
        fail_if(parsed.isNull(), message, parsed).alias("date"),
        F.col("cit_day").cast("bigint").alias("cit_day"),
        F.col("cit").cast("bigint").alias("cit"),
    )


def eligible_cohort(
    clean: DataFrame,
    min_preprint_days: int = MIN_PREPRINT_DAYS,
    published_by: str = PUBLISHED_BY,
) -> DataFrame:
    """Cleaned articles with at least ``min_preprint_days`` as a preprint and
    published on or before ``published_by``; both bounds inclusive."""
    cutoff = dt.date.fromisoformat(published_by)
    return clean.where(
        (F.col("preprint_days") >= min_preprint_days) & (F.col("publication_date") <= F.lit(cutoff))
    )


def published_dois(articles: DataFrame) -> DataFrame:
    """Distinct lower-cased DOIs of all articles, eligible or not; a null
    DOI gives one null row."""
    require_columns(articles, ["doi"], "articles")
    return articles.select(F.lower("doi").alias("doi")).distinct()


def one_row_per_article(cohort: DataFrame, columns: list[str]) -> DataFrame:
    """The cohort keyed by ``arxiv_id``, stopping the job if an id repeats.

    The grouping is the shuffle the joins by article need anyway, so the
    check adds no pass; as a filter on the grouped count it sees every id,
    whichever way the result is joined.
    """
    grouped = cohort.groupBy("arxiv_id").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.first(c).alias(c) for c in columns]
    )
    message = F.concat(
        F.lit("eligible articles: arxiv_id '"), F.col("arxiv_id"),
        F.lit("' occurs "), F.col("_rows").cast("string"), F.lit(" times after lower-casing"),
    )
    return grouped.where(fail_if(F.col("_rows") > 1, message, F.lit(True))).select("arxiv_id", *columns)


def article_days(clean: DataFrame) -> DataFrame:
    """Citation rows collapsed per article, date, offset and DOI.

    ``rows`` counts the collapsed rows, ``cit`` sums their counts with null
    as 0. Computed with a partial aggregate, so the shuffle carries at most
    one record per distinct citation day and task.
    """
    return clean.groupBy("arxiv_id", "date", "cit_day", "doi").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.coalesce(F.col("cit"), F.lit(0))).alias("cit"),
    )


def in_preprint_year(window_days: int = WINDOW_DAYS) -> Column:
    return F.col("cit_day") <= window_days


def in_postprint_year(window_days: int = WINDOW_DAYS) -> Column:
    return F.datediff(F.col("date"), F.col("publication_date")).between(0, window_days)


def cohort_days(cohort: DataFrame, citations_clean: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Collapsed citation days of cohort articles with both window flags."""
    return in_cohort(article_days(citations_clean), cohort, window_days)


def in_cohort(days: DataFrame, cohort: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """The :func:`article_days` of cohort articles with both window flags."""
    keys = cohort.select("arxiv_id", "preprint_date", "publication_date")
    return days.join(keys, "arxiv_id").withColumns({"pre": in_preprint_year(window_days), "post": in_postprint_year(window_days)})


def earliest_row(flag: Column) -> Column:
    """``(date, doi)`` of the earliest-dated flagged row with a DOI, ties to
    the smaller DOI; null if there is none. A minimum, so partial results
    of separate batches merge with ``least``."""
    return F.min(F.when(flag & F.col("doi").isNotNull(), F.struct("date", "doi")))


def earliest_doi(flag: Column) -> Column:
    """DOI of the earliest-dated flagged row with a DOI (see :func:`earliest_row`)."""
    return earliest_row(flag)["doi"]


def window_summary(days: DataFrame) -> DataFrame:
    """Per cited cohort article: both window totals, whether any usable
    row falls in a window, and the earliest in-window row with a DOI.

    Every column is a sum, a maximum or a minimum, so summaries of
    separate citation batches combine into the summary of their union.
    """
    either = F.col("pre") | F.col("post")
    return days.groupBy("arxiv_id").agg(
        F.sum(F.when(F.col("pre"), F.col("cit")).otherwise(0)).alias("preprint_total"),
        F.sum(F.when(F.col("post"), F.col("cit")).otherwise(0)).alias("postprint_total"),
        F.max(either).alias("in_window"),
        earliest_row(either).alias("window_first"),
    )


def merged_summaries(parts: DataFrame) -> DataFrame:
    """The window summary of disjoint citation batches' union, from the rows of
    their summaries."""
    return parts.groupBy("arxiv_id").agg(
        F.sum("preprint_total").alias("preprint_total"),
        F.sum("postprint_total").alias("postprint_total"),
        F.max("in_window").alias("in_window"),
        F.min("window_first").alias("window_first"),
    )


def prepared(
    articles: DataFrame,
    citations: DataFrame,
    min_preprint_days: int = MIN_PREPRINT_DAYS,
    published_by: str = PUBLISHED_BY,
) -> tuple[DataFrame, DataFrame]:
    """The checked, unique cohort and the cleaned citations."""
    return cohort_of(articles, min_preprint_days, published_by), clean_citations(citations)


def cohort_of(
    articles: DataFrame,
    min_preprint_days: int = MIN_PREPRINT_DAYS,
    published_by: str = PUBLISHED_BY,
) -> DataFrame:
    """Eligible articles, checked and keyed by ``arxiv_id``, with the columns
    the first-year table takes from the article."""
    return one_row_per_article(
        eligible_cohort(clean_articles(articles), min_preprint_days, published_by),
        ["doi", "preprint_date", "publication_date"],
    )


# Schema of :func:`window_summary`, the mergeable per-article state.
SUMMARY_SCHEMA = (
    "arxiv_id string, preprint_total bigint, postprint_total bigint, "
    "in_window boolean, window_first struct<date: date, doi: string>"
)


def first_year_citations(
    articles: DataFrame,
    citations: DataFrame,
    window_days: int = WINDOW_DAYS,
    min_preprint_days: int = MIN_PREPRINT_DAYS,
    published_by: str = PUBLISHED_BY,
) -> DataFrame:
    """One row per eligible article with both first-year totals.

    ``doi`` is the DOI of the earliest-dated in-window citation row that has
    one (ties to the smaller DOI; null if none) for articles cited in a
    window, and the article's lower-cased DOI otherwise. Dates come from
    the article. Uncited articles get zero totals. Unsorted; see
    :func:`ranked` for the published order.
    """
    cohort, clean = prepared(articles, citations, min_preprint_days, published_by)
    summary = cohort_summary(cohort, clean, window_days)
    return summary.select(
        "arxiv_id",
        F.when(F.col("in_window"), F.col("window_first.doi")).otherwise(F.col("article_doi")).alias("doi"),
        F.col("postprint_total").cast("bigint").alias("postprint_citations_1styear"),
        "preprint_date",
        "publication_date",
        F.col("preprint_total").cast("bigint").alias("preprint_citations_1styear"),
    )


def cohort_summary(cohort: DataFrame, clean: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Every cohort article with its window summary, in one join.

    The cohort is joined to the collapsed citation days with a left outer
    join, so an uncited article keeps one row of nulls (zero totals, a null
    ``in_window``), and the aggregate runs on the join's own partitioning by
    ``arxiv_id``: one cohort scan, one join, no further shuffle.
    """
    articles = cohort.withColumnRenamed("doi", "article_doi")
    days = articles.join(article_days(clean), "arxiv_id", "left").withColumns(
        {"pre": in_preprint_year(window_days), "post": in_postprint_year(window_days)}
    )
    either = F.col("pre") | F.col("post")
    return days.groupBy("arxiv_id", "article_doi", "preprint_date", "publication_date").agg(
        F.sum(F.when(F.col("pre"), F.col("cit")).otherwise(0)).alias("preprint_total"),
        F.sum(F.when(F.col("post"), F.col("cit")).otherwise(0)).alias("postprint_total"),
        F.max(either).alias("in_window"),
        earliest_row(either).alias("window_first"),
    )


def finish(cohort: DataFrame, summary: DataFrame) -> DataFrame:
    """Attach per-article window totals to the whole cohort, zero-filled."""
    return cohort.join(summary, "arxiv_id", "left").select(
        "arxiv_id",
        F.when(F.col("in_window"), F.col("window_first.doi")).otherwise(F.col("doi")).alias("doi"),
        F.coalesce(F.col("postprint_total"), F.lit(0)).cast("bigint").alias("postprint_citations_1styear"),
        "preprint_date",
        "publication_date",
        F.coalesce(F.col("preprint_total"), F.lit(0)).cast("bigint").alias("preprint_citations_1styear"),
    )


def ranked(article_citations: DataFrame) -> DataFrame:
    """The published order: postprint total, preprint total, arxiv_id, all
    descending (a range-partitioned sort, no single-task step)."""
    return article_citations.select(*ARTICLE_CITATION_COLUMNS).orderBy(
        F.desc("postprint_citations_1styear"), F.desc("preprint_citations_1styear"), F.desc("arxiv_id")
    )


def citation_coverage(articles: DataFrame, citations: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Each eligible article as ``in_window`` (a usable row in either window,
    whatever its count), ``outside_window`` (usable rows, none in a window)
    or ``never_cited`` (no usable row)."""
    cohort, clean = prepared(articles, citations)
    return cohort_summary(cohort, clean, window_days).select(
        "arxiv_id",
        F.when(F.col("in_window"), F.lit("in_window"))
        .when(F.col("in_window").isNotNull(), F.lit("outside_window"))
        .otherwise(F.lit("never_cited"))
        .alias("coverage"),
    )


COVERAGE_CLASSES = ("in_window", "outside_window", "never_cited")


def coverage_summary(coverage: DataFrame) -> DataFrame:
    """Exactly one row per coverage class with its article count, 0 if empty."""
    counts = coverage.agg(
        *[F.count(F.when(F.col("coverage") == c, 1)).alias(c) for c in COVERAGE_CLASSES]
    )
    rows = F.array(*[F.struct(F.lit(c).alias("coverage"), F.col(c).alias("articles")) for c in COVERAGE_CLASSES])
    return counts.select(F.inline(rows))


def window_totals(
    articles: DataFrame, citations: DataFrame, window: str, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Per eligible article with a usable row in one window (``"pre"`` or
    ``"post"``): that window's summed citations and earliest DOI."""
    name = {"pre": "preprint_citations_1styear", "post": "postprint_citations_1styear"}[window]
    cohort, clean = prepared(articles, citations)
    days = cohort_days(cohort, clean, window_days).where(F.col(window))
    return days.groupBy("arxiv_id", "preprint_date", "publication_date").agg(
        earliest_doi(F.lit(True)).alias("doi"), F.sum("cit").cast("bigint").alias(name)
    ).select("arxiv_id", "doi", "preprint_date", "publication_date", name)


def window_overlap(articles: DataFrame, citations: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Eligible articles with usable rows that count in both windows:
    how many such rows (repeats included) and their summed citations."""
    cohort, clean = prepared(articles, citations)
    days = cohort_days(cohort, clean, window_days).where(F.col("pre") & F.col("post"))
    return days.groupBy("arxiv_id").agg(
        F.sum("rows").cast("bigint").alias("overlap_rows"),
        F.sum("cit").cast("bigint").alias("overlap_citations"),
    )


def citation_timeline(articles: DataFrame, citations: DataFrame) -> DataFrame:
    """Every usable citation row of an eligible article, repeats kept, with
    its offset from posting (``cit_day`` as given) and from publication,
    ordered by article and date.

    The rows are not collapsed here, so the join deals each article's rows
    over several tasks, and the final range sort spreads them by date.
    """
    cohort, clean = prepared(articles, citations)
    keys = cohort.select("arxiv_id", "preprint_date", "publication_date")
    return (
        spread_join(clean, keys, {"arxiv_id": "arxiv_id"})
        .select(
            "arxiv_id",
            "doi",
            "date",
            F.col("cit_day").alias("days_from_preprint_posted"),
            "cit",
            "preprint_date",
            "publication_date",
            F.datediff("date", "publication_date").cast("bigint").alias("days_from_publication"),
        )
        .orderBy("arxiv_id", "date")
    )


PERIOD_DAYS = 30
PERIODS = 12  # on either side of publication


def publication_event_study(articles: DataFrame, citations: DataFrame) -> DataFrame:
    """Citations of eligible articles in 30-day periods around publication.

    Period 0 starts on the day of publication. Always one row per period from
    -12 to 11: ``cited_articles`` with a usable citation day in it, their summed
    ``citations``, and ``mean_citations`` per article of the whole cohort, null
    if that is empty. An article is first reduced to its periods, so one with a
    large share of all rows leaves at most 24.
    """
    cohort, clean = prepared(articles, citations)
    keys = cohort.select("arxiv_id", "preprint_date", "publication_date")
    day = F.datediff("date", "publication_date")
    found = cohort_days(keys, clean).withColumn("period", F.floor(day / PERIOD_DAYS).cast("int"))
    found = found.where(F.col("period").between(-PERIODS, PERIODS - 1))
    found = found.groupBy("arxiv_id", "period").agg(F.sum("cit").alias("cit"))
    found = found.groupBy("period").agg(F.count("*").alias("cited_articles"), F.sum("cit").alias("citations"))
    periods = articles.sparkSession.range(-PERIODS, PERIODS).select(F.col("id").cast("int").alias("period"))
    size = cohort.agg(F.count("*").alias("n")).scalar()
    total = F.coalesce("citations", F.lit(0)).cast("bigint")
    return periods.join(found, "period", "left").select(
        "period",
        F.coalesce("cited_articles", F.lit(0)).alias("cited_articles"),
        total.alias("citations"),
        F.try_divide(total.cast("double"), size.cast("double")).alias("mean_citations"),
    )


def date_offset_sensitivity(
    articles: DataFrame, citations: DataFrame, window_days: int = WINDOW_DAYS, min_preprint_days: int = MIN_PREPRINT_DAYS
) -> DataFrame:
    """Articles for which it matters whether day counts are taken as delivered
    or from the dates: eligible in one reading only, or with different totals
    of the preprint year.

    Returns ``eligible_given``, ``eligible_by_dates`` and the totals
    ``preprint_given`` and ``preprint_by_dates``, null where not eligible. Both
    readings come from one join of the articles with their citation days.
    """
    clean = eligible_cohort(clean_articles(articles), min_preprint_days=-(2**31))  # published in time
    by_dates = F.datediff("publication_date", "preprint_date") >= min_preprint_days
    readings = clean.withColumns({"given": F.col("preprint_days") >= min_preprint_days, "by_dates": by_dates})
    either = one_row_per_article(readings.where("given or by_dates"), ["preprint_date", "given", "by_dates"])
    days = either.join(article_days(clean_citations(citations)), "arxiv_id", "left")
    offset = F.datediff("date", "preprint_date")

    def total(eligible: str, inside: Column) -> Column:
        return F.when(F.col(eligible), F.sum(F.when(inside, F.col("cit")).otherwise(0)))

    found = days.groupBy("arxiv_id", "given", "by_dates").agg(
        total("given", in_preprint_year(window_days)).alias("preprint_given"),
        total("by_dates", offset <= window_days).alias("preprint_by_dates"),
    )
    return found.where(~F.col("preprint_given").eqNullSafe(F.col("preprint_by_dates"))).select(
        "arxiv_id",
        F.col("given").alias("eligible_given"),
        F.col("by_dates").alias("eligible_by_dates"),
        F.col("preprint_given").cast("bigint").alias("preprint_given"),
        F.col("preprint_by_dates").cast("bigint").alias("preprint_by_dates"),
    )


def cohort_histogram(articles: DataFrame, column: str, bins: int = 100) -> DataFrame:
    """Equal-width histogram of a given citation count over eligible articles."""
    cohort = eligible_cohort(clean_articles(articles))
    return equal_width_histogram(cohort.select(column), column, bins)


def run_citation_job(
    articles: DataFrame,
    citations: DataFrame,
    out_dir: str,
    export_dois: bool = True,
    mode: str = "errorifexists",
) -> DataFrame:
    """The whole citation job: export the published DOI list as CSV
    (``out_dir/published_dois``) for the bibliographic match, write the
    first-year table in ranked order (``out_dir/article_citations``) and
    return the stored table."""
    from citelens.sources.sinks import write_csv, write_parquet

    if export_dois:
        write_csv(published_dois(articles), f"{out_dir}/published_dois", mode)
    stored = write_parquet(ranked(first_year_citations(articles, citations)), f"{out_dir}/article_citations", mode)
    return articles.sparkSession.read.parquet(stored)


def totals_by_publication_year(article_citations: DataFrame) -> DataFrame:
    """Per publication year of the eligible articles: how many there are,
    how many were cited in either first year, and the summed first-year
    totals. One partial aggregate over the first-year table."""
    cited = (F.col("preprint_citations_1styear") > 0) | (F.col("postprint_citations_1styear") > 0)
    return article_citations.groupBy(F.year("publication_date").alias("publication_year")).agg(
        F.count("*").alias("articles"),
        F.count(F.when(cited, 1)).alias("cited_articles"),
        F.sum("preprint_citations_1styear").cast("bigint").alias("preprint_total"),
        F.sum("postprint_citations_1styear").cast("bigint").alias("postprint_total"),
    )
