"""The whole project in one run: citation totals, then the author link."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citelens.plans import authors, citations, linking
from citelens.sources.sinks import write_csv, write_parquet
from citelens.sources.tables import read_table


def run_project(
    spark: SparkSession,
    folder: str,
    published_dois: str,
    article_citations: str,
    first_author_citations: str,
    mode: str = "errorifexists",
) -> DataFrame:
    """Run both jobs over the tables of ``folder``, Parquet or CSV deliveries.

    Writes, each to the folder given for it: the list of published DOIs as CSV,
    for the bibliographic match; the first-year citations of every eligible
    article in ranked order; and, from the stored copy of that table, its link
    to first authors. Returns the stored link.
    """
    articles = read_table(spark, folder, "articles")
    write_csv(citations.published_dois(articles), published_dois, mode)
    table = citations.first_year_citations(articles, read_table(spark, folder, "citations"))
    write_parquet(citations.ranked(table), article_citations, mode)
    first = authors.first_authors(authors.clean_authorships(read_table(spark, folder, "authorships")))
    return linking.run_link_job(article_citations, first, first_author_citations, mode)
