"""Articles' first-year citations next to their authors.

A link matches each article of the first-year table to author rows of one
role with ``affiliation_seq = 1`` by DOI. It is a left join from the
articles: an article without a match keeps one row with null author
columns, and an article whose author has m first affiliations or
organisations gets m rows that repeat its totals, so totals must not be
summed over a link without first reducing it to one row per article (as
the per-institution and per-country totals here do).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelens.operators.duplicates import repeated_keys
from citelens.operators.ranking import top_rows
from citelens.schemas import ARTICLE_CITATION_COLUMNS, LINK_AUTHOR_COLUMNS, LINK_COLUMNS


def first_affiliation_rows(authors: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Author rows with ``affiliation_seq = 1`` in link columns."""
    return authors.where(F.col("affiliation_seq") == 1).select(
        F.col("doi_code").alias("doi"),
        "cluster_id",
        "gender",
        F.col("organization_enhanced").alias("institution"),
        "country",
        "affiliation_seq",
        "affiliation_organization_enhanced_seq",
        "organization_enhanced_id",
        *(extra or []),
    )


def link_authors(
    article_citations: DataFrame,
    authors: DataFrame,
    normalize_doi: bool = False,
    extra: list[str] | None = None,
) -> DataFrame:
    """Every article with its matching first-affiliation author rows.

    The DOI match is exact (case-sensitive, untrimmed) unless
    ``normalize_doi``, which compares lower-cased DOIs; a null DOI matches
    nothing. ``doi`` and the citation columns always come from the article.
    """
    extra = extra or []
    people = first_affiliation_rows(authors, extra).withColumnRenamed("doi", "author_doi")
    articles = article_citations.select(*ARTICLE_CITATION_COLUMNS)
    if normalize_doi:
        people = people.withColumn("_match", F.lower("author_doi"))
        condition = F.lower(articles["doi"]) == people["_match"]
    else:
        condition = articles["doi"] == people["author_doi"]
    linked = articles.join(people, condition, "left")
    return linked.select(*LINK_COLUMNS, *extra)


def ranking_order(columns: list[str]) -> list[Column]:
    """Totals and ``arxiv_id`` descending, then the author columns ascending
    with nulls last: a total order for the ranked displays."""
    head = [F.desc("postprint_citations_1styear"), F.desc("preprint_citations_1styear"), F.desc("arxiv_id")]
    tail = [F.col(c).asc_nulls_last() for c in LINK_AUTHOR_COLUMNS if c in columns]
    return head + tail


def head_ranked(link: DataFrame, n: int = 30) -> DataFrame:
    """The first ``n`` rows of a link in ranking order, numbered ``rank``."""
    return top_rows(link, ranking_order(link.columns), n, "rank")


def repeated_doi_rows(link: DataFrame) -> DataFrame:
    """Link rows whose DOI occurs in two or more rows (nulls as one DOI)."""
    return repeated_keys(link, ["doi"], "rows_for_doi")


def totals_by(link: DataFrame, keys: list[str]) -> DataFrame:
    """Per value of ``keys`` (non-null first key): distinct articles and the
    sums of their two totals, each article once per key however many link
    rows it has there. Both steps aggregate partially, so a dominant
    institution or country costs no single large task."""
    once = (
        link.where(F.col(keys[0]).isNotNull())
        .groupBy(*keys, "arxiv_id")
        .agg(
            F.max("preprint_citations_1styear").alias("pre"),
            F.max("postprint_citations_1styear").alias("post"),
        )
    )
    return once.groupBy(*keys).agg(
        F.count("*").alias("articles"),
        F.sum("pre").cast("bigint").alias("preprint_total"),
        F.sum("post").cast("bigint").alias("postprint_total"),
    )


def doi_case_mismatches(article_citations: DataFrame, first: DataFrame) -> DataFrame:
    """Articles whose DOI matches no first-author ``doi_code`` exactly but
    matches one after lower-casing both; ``matching_doi_code`` is the
    smallest such code."""
    codes = first.select("doi_code").where(F.col("doi_code").isNotNull()).distinct()
    articles = article_citations.select("arxiv_id", "doi").where(F.col("doi").isNotNull())
    unmatched = articles.join(codes, articles["doi"] == codes["doi_code"], "left_anti")
    lowered = codes.select(F.lower("doi_code").alias("_match"), "doi_code")
    return (
        unmatched.join(lowered, F.lower(unmatched["doi"]) == lowered["_match"])
        .groupBy("arxiv_id", "doi")
        .agg(F.min("doi_code").alias("matching_doi_code"))
    )


def impact_link(link: DataFrame, full: DataFrame, frac: DataFrame) -> DataFrame:
    """One row per distinct (article, first author) of a link, with the
    author's pseudo h-index under full and fractional counting (null if
    the author has no value)."""
    pairs = (
        link.where(F.col("cluster_id").isNotNull())
        .select("arxiv_id", "cluster_id", "doi", "preprint_citations_1styear", "postprint_citations_1styear")
        .distinct()
    )
    full_h = full.select("cluster_id", F.col("pseudo_h").alias("pseudo_h_full"))
    frac_h = frac.select("cluster_id", F.col("pseudo_h").alias("pseudo_h_frac"))
    return pairs.join(full_h, "cluster_id", "left").join(frac_h, "cluster_id", "left").select(
        "arxiv_id", "cluster_id", "doi", "preprint_citations_1styear", "postprint_citations_1styear",
        "pseudo_h_full", "pseudo_h_frac",
    )


def run_link_job(
    article_citations_path: str, first: DataFrame, out_path: str, mode: str = "errorifexists"
) -> DataFrame:
    """Read the stored first-year table, link it to the first authors and
    write the link; return the stored link."""
    from citelens.sources.sinks import write_parquet

    spark = first.sparkSession
    articles = spark.read.parquet(article_citations_path)
    return spark.read.parquet(write_parquet(link_authors(articles, first), out_path, mode))


def totals_by_collaboration(article_citations: DataFrame, clean_authors: DataFrame) -> DataFrame:
    """First-year totals per collaboration type: articles matched (exact
    DOI) to author rows of that type, each article counted once per type.

    Author rows are first reduced to distinct (DOI, type) pairs, so an
    article's many author rows cost one shuffled record per type.
    """
    types = (
        clean_authors.where(F.col("doi_code").isNotNull() & F.col("collaboration_type_no").isNotNull())
        .select(F.col("doi_code").alias("doi"), "collaboration_type_no")
        .distinct()
    )
    articles = article_citations.select("arxiv_id", "doi", "preprint_citations_1styear", "postprint_citations_1styear")
    return totals_by(articles.join(types, "doi"), ["collaboration_type_no"])


def folded_name(column: str) -> Column:
    """A name with case and surrounding spaces folded away; empty is null."""
    return F.nullif(F.lower(F.trim(F.col(column))), F.lit(""))


def totals_by_folded_country(link: DataFrame) -> DataFrame:
    """:func:`totals_by` country after folding case and surrounding spaces,
    so ``UK``, ``uk`` and `` UK `` are one country (named in lower case); a
    name that is empty after trimming counts as no country. Spelling
    variants such as ``UK`` and ``United Kingdom`` stay apart."""
    return totals_by(link.withColumn("country", folded_name("country")), ["country"])
