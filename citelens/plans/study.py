"""The study table, with one first and one last author for every article, and
what the study reads from it.

Here DOIs match regardless of case. An article has many author rows, and a role
can hold several authors and affiliations; :func:`author_roles` picks one author
by a fixed rule, so every article is one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citelens.operators.least_squares import least_squares
from citelens.plans.authors import analysis_columns
from citelens.schemas import ARTICLE_CITATION_COLUMNS
from citelens.sources.sinks import write_parquet

ROLES = ("first", "last")


def author_roles(authorships: DataFrame) -> DataFrame:
    """``doi`` (lower-cased) with the structs ``first`` and ``last``: the first
    and the last author of an article, null where it has none.

    Only rows with ``affiliation_seq = 1`` count for a role: the first author's
    have ``author_seq = 1``, the last author's the highest ``author_seq`` that
    any row of the article has. Among several authors in a role the smallest
    ``cluster_id`` is taken, with its ``gender`` (null unless it is one value),
    ``institutions`` and ``countries`` (sorted sets) in that role.

    Copies of a row change none of this, so the raw rows are aggregated as they
    are, first per author and then per article.
    """
    rows = analysis_columns(authorships).where(F.col("doi_code").isNotNull() & F.col("author_seq").isNotNull())
    counts = F.col("affiliation_seq") == 1
    people = rows.groupBy(F.lower("doi_code").alias("doi"), "author_seq", "cluster_id").agg(
        F.coalesce(F.max(counts), F.lit(False)).alias("counts"),
        F.min(F.when(counts, F.col("gender"))).alias("least"),
        F.max(F.when(counts, F.col("gender"))).alias("most"),
        F.array_sort(F.collect_set(F.when(counts, F.col("organization_enhanced")))).alias("institutions"),
        F.array_sort(F.collect_set(F.when(counts, F.col("country")))).alias("countries"),
    )
    usable = F.col("counts") & F.col("cluster_id").isNotNull()
    author = F.struct(
        "cluster_id", F.when(F.col("least") == F.col("most"), F.col("least")).alias("gender"), "institutions", "countries"
    )
    # The highest position comes first, and there the authors that can hold the role.
    last = F.min(F.struct((-F.col("author_seq")).alias("place"), (~usable).alias("unusable"), author.alias("author")))
    return people.groupBy("doi").agg(
        F.min(F.when(usable & (F.col("author_seq") == 1), author)).alias("first"), last.alias("found")
    ).select("doi", "first", F.when(~F.col("found.unusable"), F.col("found.author")).alias("last"))


def article_author_dataset(article_citations: DataFrame, authorships: DataFrame, scores: DataFrame) -> DataFrame:
    """One row per article of the first-year table, with the attributes of its
    first and last author and their pseudo h-index from ``scores``.

    A sole author fills both roles. Without an author the columns of a role are
    null and its lists empty.
    """
    articles = article_citations.select(*ARTICLE_CITATION_COLUMNS, F.lower("doi").alias("_doi"))
    found = articles.join(author_roles(authorships).withColumnRenamed("doi", "_doi"), "_doi", "left")
    known = scores.where("cluster_id is not null").groupBy("cluster_id").agg(F.max("pseudo_h").alias("pseudo_h"))
    for role in ROLES:
        own = known.select(F.col("cluster_id").alias(f"_{role}"), F.col("pseudo_h").alias(f"{role}_pseudo_h"))
        found = found.join(own, F.col(f"{role}.cluster_id") == F.col(f"_{role}"), "left")
    return found.select(*ARTICLE_CITATION_COLUMNS, *[c for role in ROLES for c in _role_columns(role)])


def _role_columns(role: str) -> list[Column]:
    texts = F.array().cast("array<string>")
    return [
        F.col(f"{role}.cluster_id").alias(f"{role}_cluster_id"),
        F.col(f"{role}.gender").alias(f"{role}_gender"),
        F.coalesce(F.col(f"{role}.institutions"), texts).alias(f"{role}_institutions"),
        F.coalesce(F.col(f"{role}.countries"), texts).alias(f"{role}_countries"),
        F.col(f"{role}_pseudo_h"),
    ]


def run_study_job(
    article_citations: DataFrame, authorships: DataFrame, scores: DataFrame, out_path: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write the study table and return the stored copy."""
    table = article_author_dataset(article_citations, authorships, scores)
    return table.sparkSession.read.parquet(write_parquet(table, out_path, mode))


PREDICTORS = ["preprint_citations", "first_female", "last_female", "first_pseudo_h", "last_pseudo_h", "publication_year"]


def postprint_citation_model(study: DataFrame) -> DataFrame:
    """How citations in the first year after publication go with those before,
    with gender and standing of first and last author, and with the year.

    A least-squares fit of ``ln(1 + citations)`` over the articles of the study
    table whose two authors have a known gender and a pseudo h-index. Citations
    and pseudo h-index enter as ``ln(1 + x)``, gender as 1 for women, the year
    of publication counted from 2010. One row per term: ``coefficient``,
    ``std_error`` and ``articles``, the number of articles in the fit.
    """
    def log_of(column: str) -> Column:
        return F.log1p(F.col(column).cast("double"))

    known = study.where(
        F.col("first_gender").isin("f", "m") & F.col("last_gender").isin("f", "m")
        & F.col("first_pseudo_h").isNotNull() & F.col("last_pseudo_h").isNotNull()
        & (F.col("preprint_citations_1styear") >= 0) & (F.col("postprint_citations_1styear") >= 0)
    )
    rows = known.select(
        log_of("postprint_citations_1styear").alias("citations"),
        log_of("preprint_citations_1styear").alias("preprint_citations"),
        (F.col("first_gender") == "f").cast("int").alias("first_female"),
        (F.col("last_gender") == "f").cast("int").alias("last_female"),
        log_of("first_pseudo_h").alias("first_pseudo_h"),
        log_of("last_pseudo_h").alias("last_pseudo_h"),
        (F.year("publication_date") - 2010).alias("publication_year"),
    )
    return least_squares(rows, "citations", PREDICTORS).withColumnRenamed("n", "articles")


TOP_SHARE = 10  # top-cited articles are fewer than one in so many


def citation_standards(article_citations: DataFrame) -> DataFrame:
    """What a citation count is measured against: for each ``year`` of
    publication the ``mean`` count after publication, and ``top``, the smallest
    count that fewer than a tenth of the year's articles exceed.

    Works on how many articles have each count, so a year's articles are never
    sorted in one task."""
    counts = article_citations.groupBy(
        F.year("publication_date").alias("year"), F.col("postprint_citations_1styear").alias("c")
    ).agg(F.count("*").alias("n"))
    sums = counts.groupBy("year").agg(
        F.sum("n").alias("articles"), (F.sum(F.col("n") * F.col("c")) / F.sum("n")).alias("mean")
    )
    above = Window.partitionBy("year").orderBy(F.desc("c")).rowsBetween(Window.unboundedPreceding, -1)
    larger = counts.withColumn("larger", F.coalesce(F.sum("n").over(above), F.lit(0)))
    few = F.col("larger") * TOP_SHARE < F.col("articles")
    return larger.join(sums, "year").groupBy("year").agg(F.first("mean").alias("mean"), F.min(F.when(few, F.col("c"))).alias("top"))


def institution_citation_impact(article_citations: DataFrame, authorships: DataFrame) -> DataFrame:
    """Citation impact of every institution under fractional counting.

    An article counts for the institutions of all its author rows, in equal
    shares. Its citations after publication are divided by the mean of its year
    of publication (0 where the mean is 0). Returns ``articles``,
    ``publications`` (the sum of shares), ``mncs`` (the weighted mean of those
    ratios) and ``pp_top10`` (the weighted share of cited articles in the top
    tenth of their year, ties included). Reads ``article_citations`` twice.
    """
    rows = analysis_columns(authorships).where(F.col("doi_code").isNotNull())
    places = rows.groupBy(F.lower("doi_code").alias("doi")).agg(F.collect_set("organization_enhanced_id").alias("places"))
    c = F.col("postprint_citations_1styear")
    # One row for every calendar year: small, whatever the number of articles.
    standards = F.broadcast(citation_standards(article_citations))
    rated = article_citations.withColumn("year", F.year("publication_date")).join(standards, "year").select(
        F.lower("doi").alias("doi"),
        F.when(F.col("mean") == 0, 0.0).otherwise(c / F.col("mean")).alias("ratio"),
        ((c > 0) & (c >= F.col("top"))).cast("double").alias("is_top"),
    )
    shares = rated.join(places.where(F.size("places") > 0), "doi").select(
        F.explode("places").alias("organization_enhanced_id"), (F.lit(1.0) / F.size("places")).alias("share"), "ratio", "is_top"
    )
    total = F.sum("share")
    return shares.groupBy("organization_enhanced_id").agg(
        F.count("*").alias("articles"),
        total.alias("publications"),
        (F.sum(F.col("share") * F.col("ratio")) / total).alias("mncs"),
        (F.sum(F.col("share") * F.col("is_top")) / total).alias("pp_top10"),
    )
