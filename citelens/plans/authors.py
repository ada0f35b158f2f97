"""Author metadata: de-duplication, profiles, breakdowns and author roles.

Author rows are article x author x affiliation x organisation, so counts
here are of affiliation rows, not people, and an author can hold several
rows in one role.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelens.functions.checks import require_columns
from citelens.operators.breakdowns import value_counts
from citelens.operators.duplicates import duplicate_copies, duplicate_summary, repeated_keys
from citelens.operators.profile import column_profile
from citelens.schemas import AUTHOR_COLUMNS

BREAKDOWN_COLUMNS = ["gender", "organization_enhanced", "country", "is_industry", "collaboration_type_no"]


def analysis_columns(raw: DataFrame) -> DataFrame:
    """The thirteen analysis columns of every raw row, typed, duplicates kept;
    fails on a missing one."""
    require_columns(raw, AUTHOR_COLUMNS, "authorships")
    return raw.select(*[F.col(c).cast(t).alias(c) for c, t in AUTHOR_COLUMNS.items()])


def clean_authorships(raw: DataFrame) -> DataFrame:
    """One row per distinct combination of the thirteen columns (null equal
    to null, text exact); other columns are dropped first, so rows that
    differ only there collapse. Idempotent. A partial aggregate collapses
    copies before the shuffle."""
    return analysis_columns(raw).distinct()


def authorship_profile(raw: DataFrame) -> DataFrame:
    return column_profile(analysis_columns(raw))


def authorship_duplicate_count(raw: DataFrame) -> DataFrame:
    return duplicate_summary(analysis_columns(raw))


def authorship_duplicate_rows(raw: DataFrame) -> DataFrame:
    return duplicate_copies(analysis_columns(raw), "copies")


def author_breakdowns(clean: DataFrame) -> DataFrame:
    """Row counts per non-null value of gender, organisation, country,
    industry flag and collaboration type."""
    return value_counts(clean, BREAKDOWN_COLUMNS)


def first_authors(clean: DataFrame) -> DataFrame:
    """Every row with ``author_seq = 1``: one per first author, affiliation
    and organisation. A null DOI may still have a first author."""
    return clean.where(F.col("author_seq") == 1)


def last_author_positions(clean: DataFrame) -> DataFrame:
    """Highest non-null ``author_seq`` per non-null ``doi_code`` (exact text)."""
    return (
        clean.where(F.col("doi_code").isNotNull() & F.col("author_seq").isNotNull())
        .groupBy("doi_code")
        .agg(F.max("author_seq").alias("last_author_seq_in_article"))
    )


def last_authors(authorships: DataFrame) -> DataFrame:
    """Every distinct row at the highest byline position of its article, with
    that position. All affiliation rows of the last author are kept, and tied
    authors too; a sole author is also a first author. Null DOIs and null
    positions give no rows.

    Takes raw or cleaned rows. Copies don't change a maximum, so they are
    removed last, among the few rows at a last position, and not among all.
    Positions come from a partial aggregate and are joined back by DOI.
    """
    rows = analysis_columns(authorships).where(F.col("doi_code").isNotNull() & F.col("author_seq").isNotNull())
    return rows.join(last_author_positions(rows), "doi_code").where(
        F.col("author_seq") == F.col("last_author_seq_in_article")
    ).select(*AUTHOR_COLUMNS, "last_author_seq_in_article").distinct()


def repeated_last_authors(last: DataFrame) -> DataFrame:
    """Last-author rows of articles with two or more of them, with the count."""
    return repeated_keys(last, ["doi_code"], "rows_for_doi")


def missing_affiliations(first: DataFrame) -> DataFrame:
    """First-author rows with neither an affiliation position nor an
    organisation (both null)."""
    return first.where(F.col("affiliation_seq").isNull() & F.col("organization_enhanced").isNull())


AUTHOR_TABLES = ("authorships_clean", "first_authors", "last_authors")


def run_author_job(
    raw: DataFrame,
    out_dir: str,
    tables: tuple[str, ...] = AUTHOR_TABLES,
    mode: str = "errorifexists",
) -> dict[str, DataFrame]:
    """Write the chosen author tables below ``out_dir`` (the de-duplicated
    table, the first-author and the last-author table) and return them as
    stored. Role tables derive from the stored de-duplicated table when it
    is written in the same run."""
    from citelens.sources.sinks import write_parquet

    spark = raw.sparkSession
    stored: dict[str, DataFrame] = {}
    clean = clean_authorships(raw)
    if "authorships_clean" in tables:
        clean = spark.read.parquet(write_parquet(clean, f"{out_dir}/authorships_clean", mode))
        stored["authorships_clean"] = clean
    roles = {"first_authors": first_authors(clean), "last_authors": last_authors(clean if stored else raw)}
    for name, rows in roles.items():
        if name in tables:
            stored[name] = spark.read.parquet(write_parquet(rows, f"{out_dir}/{name}", mode))
    return stored
