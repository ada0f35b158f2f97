"""Journals: how their articles are cited.

A journal is the part of a DOI that its articles share: ``10.1103/physrevd`` of
``10.1103/physrevd.88.1``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelens.operators.least_squares import inverse_products
from citelens.plans.citations import clean_articles, clean_citations, eligible_cohort

IMPACT_YEARS = (2010, 2015, 2020)
POOLED_YEARS = 5
CITED_DAYS = 1095


def journal_of(doi: Column) -> Column:
    """A lower-cased DOI up to the first ``.`` after its first ``/``; the whole
    DOI if there is none."""
    return F.when(F.contains(doi, F.lit("/")), F.regexp_extract(doi, "^[^/]*/[^.]*", 0)).otherwise(doi)


def journal_citation_effect(articles: DataFrame, article_citations: DataFrame) -> DataFrame:
    """How much more articles of one journal are cited after publication than
    those of another, at equal preprint citations and year of publication.

    A least-squares fit of ``ln(1 + citations)`` in the first year after
    publication on ``ln(1 + citations)`` in the first preprint year, the year of
    publication and an intercept for each journal, over the articles of the
    first-year table with a DOI. Returns ``journal``, ``articles`` and
    ``effect``, its intercept less the mean intercept over all articles. The
    effect is null everywhere if the articles don't determine the slopes.

    One aggregate gives means and centred products for every journal. Their sum
    determines the two slopes, and the means then give the intercepts, so the
    fit needs no column for each journal.
    """
    journals = eligible_cohort(clean_articles(articles)).where("doi is not null")
    journals = journals.select("arxiv_id", journal_of(F.col("doi")).alias("journal"))
    pre, post = F.col("preprint_citations_1styear"), F.col("postprint_citations_1styear")
    rows = article_citations.where((pre >= 0) & (post >= 0)).join(journals, "arxiv_id").select(
        "journal",
        F.log1p(pre.cast("double")).alias("before"),
        F.year("publication_date").cast("double").alias("year"),
        F.log1p(post.cast("double")).alias("after"),
    )
    names = ["before", "year", "after"]
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    found = rows.groupBy("journal").agg(
        F.count("*").alias("articles"),
        *[F.avg(c).alias(c) for c in names],
        *[F.covar_pop(a, b).alias(f"{a}_{b}") for a, b in pairs],
    ).checkpoint()
    n = F.col("articles")
    total = found.agg(
        *[(F.sum(n * F.col(c)) / F.sum(n)).alias(c) for c in names],
        *[F.sum(n * F.col(f"{a}_{b}")).alias(f"{a}_{b}") for a, b in pairs],
    ).first()
    effect = F.lit(None).cast("double")
    if total["after"] is not None:
        shared = total["before_year"]
        inverse = inverse_products(np.array([[total["before_before"], shared], [shared, total["year_year"]]]))
        if inverse is not None:
            slopes = inverse @ [total["before_after"], total["year_after"]]
            effect = F.col("after") - F.lit(total["after"])
            for name, slope in zip(names, slopes.tolist()):
                effect -= F.lit(slope) * (F.col(name) - F.lit(total[name]))
    return found.select("journal", "articles", effect.alias("effect"))


def journal_impact_factors(
    articles: DataFrame,
    citations: DataFrame,
    years: Sequence[int] = IMPACT_YEARS,
    pooled_years: int = POOLED_YEARS,
    cited_days: int = CITED_DAYS,
) -> DataFrame:
    """The impact factor of every journal in each of the ``years``.

    A ``point`` pools the articles published in the ``pooled_years`` that end
    with it. Each counts its citations from the day of publication to
    ``cited_days`` later. Returns ``journal, point, articles, citations`` and
    ``impact_factor``, citations per article. All articles with a DOI count,
    eligible or not. An article near the end of the record counts what there is.

    Citations are summed per article and day before the shuffle, so a much cited
    article costs at most a row a day and task.
    """
    year = F.year("publication_date")
    points = F.filter(F.array(*map(F.lit, years)), lambda p: (year <= p) & (year > p - pooled_years))
    members = clean_articles(articles).where("doi is not null").select(
        "arxiv_id", "publication_date", journal_of(F.col("doi")).alias("journal"), F.explode(points).alias("point")
    )
    keys = ["arxiv_id", "publication_date", "journal", "point"]
    members = members.groupBy(*keys).agg(F.count("*").alias("n"))
    days = clean_citations(citations).groupBy("arxiv_id", "date").agg(F.sum("cit").alias("cit"))
    counts = F.datediff("date", "publication_date").between(0, cited_days)
    cited = members.join(days, "arxiv_id", "left").groupBy(*keys, "n").agg(
        F.coalesce(F.sum(F.when(counts, F.col("cit"))), F.lit(0)).alias("c")
    )
    totals = cited.groupBy("journal", "point").agg(
        F.sum("n").alias("articles"), F.sum(F.col("n") * F.col("c")).alias("citations")
    )
    return totals.withColumn("impact_factor", F.col("citations") / F.col("articles"))
