"""Audits of the raw citation inputs: rows the jobs would reject, rows that
match nothing, and repeated ids, DOIs, days and rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelens.functions.checks import require_columns
from citelens.functions.dates import ISO_DATE_TEXT, is_iso_date_text
from citelens.operators.duplicates import duplicate_copies, duplicate_summary, repeated_keys
from citelens.operators.profile import column_profile
from citelens.schemas import ARTICLES, CITATIONS


def _findings(df: DataFrame, rules: dict[str, object], keep: list[str], name: str) -> DataFrame:
    """One row per row and rule that holds, rules evaluated in the scan."""
    found = F.filter(
        F.array(*[F.when(cond, F.lit(rule)) for rule, cond in rules.items()]), lambda r: r.isNotNull()
    )
    return df.select(*keep, F.explode(found).alias(name))


def article_input_check(articles: DataFrame) -> DataFrame:
    """``arxiv_id`` (as given) and ``rule`` for every article row that would
    stop the citation job: ``null_preprint_days``, ``bad_preprint_days``
    (NaN or infinite), ``bad_preprint_date``/``bad_publication_date`` (null
    or not ISO date text) and ``repeated_id`` (a lower-cased id shared with
    another row; every such row listed)."""
    require_columns(articles, ARTICLES, "articles")
    days = F.col("preprint_days").cast("double")
    per_row = _findings(
        articles,
        {
            "null_preprint_days": days.isNull(),
            "bad_preprint_days": days.isNotNull() & (F.isnan(days) | (F.abs(days) == float("inf"))),
            "bad_preprint_date": ~F.coalesce(is_iso_date_text(F.col("preprint_date")), F.lit(False)),
            "bad_publication_date": ~F.coalesce(is_iso_date_text(F.col("publication_date")), F.lit(False)),
        },
        ["arxiv_id"],
        "rule",
    )
    repeated = repeated_keys(
        articles.select("arxiv_id"), {"id": F.lower("arxiv_id")}, "_n"
    ).select("arxiv_id", F.lit("repeated_id").alias("rule"))
    return per_row.unionByName(repeated)


def citation_input_check(citations: DataFrame) -> DataFrame:
    """One row per citation row and finding (``bad_date``, ``null_date``,
    ``null_cit_day``, ``null_cit``) with the row's id, date text and
    ``cit_day`` as given."""
    require_columns(citations, CITATIONS, "citations")
    date = F.col("date")
    return _findings(
        citations,
        {
            "bad_date": date.isNotNull() & ~F.coalesce(is_iso_date_text(date), F.lit(False)),
            "null_date": date.isNull(),
            "null_cit_day": F.col("cit_day").isNull(),
            "null_cit": F.col("cit").isNull(),
        },
        ["arxiv_id", "date", "cit_day"],
        "finding",
    )


def orphan_citations(articles: DataFrame, citations: DataFrame) -> DataFrame:
    """Citation rows (all, as given) whose lower-cased id matches no
    article's lower-cased id; a null id never matches.

    One scan of both tables. Both sides of the join are plain scans, so
    adaptive execution splits an id that holds a large share of the rows.
    """
    ids = articles.select(F.lower("arxiv_id").alias("_id"))
    cited = citations.select(*CITATIONS)
    return cited.join(ids, F.lower(cited["arxiv_id"]) == ids["_id"], "left_anti")


def repeated_article_ids(articles: DataFrame) -> DataFrame:
    """Article rows whose lower-cased id occurs more than once, with the
    group size ``occurrences``."""
    return repeated_keys(articles.select(*ARTICLES), {"id": F.lower("arxiv_id")}, "occurrences")


def shared_doi_articles(articles: DataFrame) -> DataFrame:
    """Articles sharing a lower-cased DOI with another article (null DOIs
    left out), with the group size ``articles``."""
    rows = articles.where(F.col("doi").isNotNull()).select(
        F.lower("doi").alias("doi"), F.lower("arxiv_id").alias("arxiv_id")
    )
    return repeated_keys(rows, ["doi"], "articles")


def citation_duplicate_rows(citations: DataFrame) -> DataFrame:
    """Every copy of a citation row present ``k >= 2`` times, with ``copies = k``."""
    return duplicate_copies(citations.select(*CITATIONS), "copies")


def citation_duplicate_count(citations: DataFrame) -> DataFrame:
    return duplicate_summary(citations.select(*CITATIONS))


def day_text(date: F.Column) -> F.Column:
    """ISO date text without its time of day; other text unchanged."""
    return F.when(date.rlike(ISO_DATE_TEXT), F.substring(date, 1, 10)).otherwise(date)


def repeated_citation_days(citations: DataFrame) -> DataFrame:
    """Citation rows whose (lower-cased id, day) occurs in two or more rows,
    exact repeats included, with ``rows_for_day``; null dates left out."""
    rows = citations.select(*CITATIONS).where(F.col("date").isNotNull())
    return repeated_keys(
        rows, {"id": F.lower("arxiv_id"), "day": day_text(F.col("date"))}, "rows_for_day"
    )


def column_types(tables: dict[str, DataFrame]) -> DataFrame:
    """``table, column, type, non_null`` of every column of the named tables,
    to compare the types found in a delivery with those expected."""
    profiles = [
        column_profile(df).select(F.lit(name).alias("table"), "column", "type", "non_null") for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, profiles)
