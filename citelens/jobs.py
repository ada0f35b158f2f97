"""One function per report, each reading the input tables of a folder.

Every function takes a session and a folder holding ``articles``,
``citations``, ``authorships``, ``impact_full`` and ``impact_frac`` as
Parquet (``<folder>/<table>.parquet``) or as delivered in CSV
(``<folder>/<table>.csv``, a file or a folder) and returns a DataFrame. Jobs whose
output is a stored table write it to a fresh folder below
``spark.checkpoint.dir`` and return the stored copy; the others are lazy
plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citelens.operators.profile import column_profile
from citelens.plans import audits, authors, careers, citations, impact, journals, linking, study
from citelens.session import new_work_path
from citelens.sources.sinks import write_csv
from citelens.sources.tables import read_raw, read_table


def _articles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "articles")


def _citations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "citations")


def _authors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "authorships")


def _clean_authors(spark: SparkSession, folder: str) -> DataFrame:
    return authors.clean_authorships(_authors(spark, folder))


def _article_citations(spark: SparkSession, folder: str) -> DataFrame:
    return citations.first_year_citations(_articles(spark, folder), _citations(spark, folder))


def _first_authors(spark: SparkSession, folder: str) -> DataFrame:
    return authors.first_authors(_clean_authors(spark, folder))


def _first_author_link(spark: SparkSession, folder: str, normalize_doi: bool = False) -> DataFrame:
    return linking.link_authors(
        _article_citations(spark, folder), _first_authors(spark, folder), normalize_doi
    )


def _scores(spark: SparkSession, folder: str, counting: str) -> DataFrame:
    return impact.pseudo_h_index(read_table(spark, folder, f"impact_{counting}"))


# Citation job


def first_year_citations(spark: SparkSession, folder: str) -> DataFrame:
    """The whole citation job; writes the DOI list and the ranked table."""
    return citations.run_citation_job(
        _articles(spark, folder), _citations(spark, folder), new_work_path(spark, "citation-job")
    )


def published_doi_list(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lower-cased DOIs of all articles, also exported as CSV."""
    dois = citations.published_dois(_articles(spark, folder))
    write_csv(dois, new_work_path(spark, "published-dois"))
    return dois


def clean_articles(spark: SparkSession, folder: str) -> DataFrame:
    return citations.clean_articles(_articles(spark, folder))


def clean_citations(spark: SparkSession, folder: str) -> DataFrame:
    return citations.clean_citations(_citations(spark, folder))


def eligible_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return citations.eligible_cohort(citations.clean_articles(_articles(spark, folder)))


def citation_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return citations.citation_timeline(_articles(spark, folder), _citations(spark, folder))


def citation_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return citations.citation_coverage(_articles(spark, folder), _citations(spark, folder))


def citation_coverage_summary(spark: SparkSession, folder: str) -> DataFrame:
    return citations.coverage_summary(citation_coverage(spark, folder))


def preprint_year_totals(spark: SparkSession, folder: str) -> DataFrame:
    return citations.window_totals(_articles(spark, folder), _citations(spark, folder), "pre")


def postprint_year_totals(spark: SparkSession, folder: str) -> DataFrame:
    return citations.window_totals(_articles(spark, folder), _citations(spark, folder), "post")


def first_year_citations_window_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return citations.window_overlap(_articles(spark, folder), _citations(spark, folder))


def pre_publication_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return citations.cohort_histogram(_articles(spark, folder), "pre_publication_n_cit")


def post_publication_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return citations.cohort_histogram(_articles(spark, folder), "post_publication_n_cit")


def publication_event_study(spark: SparkSession, folder: str) -> DataFrame:
    return citations.publication_event_study(_articles(spark, folder), _citations(spark, folder))


def date_offset_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    return citations.date_offset_sensitivity(_articles(spark, folder), _citations(spark, folder))


# Input audits


def article_input_check(spark: SparkSession, folder: str) -> DataFrame:
    return audits.article_input_check(_articles(spark, folder))


def citation_input_check(spark: SparkSession, folder: str) -> DataFrame:
    return audits.citation_input_check(_citations(spark, folder))


def orphan_citations(spark: SparkSession, folder: str) -> DataFrame:
    return audits.orphan_citations(_articles(spark, folder), _citations(spark, folder))


def repeated_article_ids(spark: SparkSession, folder: str) -> DataFrame:
    return audits.repeated_article_ids(_articles(spark, folder))


def shared_doi_articles(spark: SparkSession, folder: str) -> DataFrame:
    return audits.shared_doi_articles(_articles(spark, folder))


def citations_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return audits.citation_duplicate_rows(_citations(spark, folder))


def citations_duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    return audits.citation_duplicate_count(_citations(spark, folder))


def repeated_citation_days(spark: SparkSession, folder: str) -> DataFrame:
    return audits.repeated_citation_days(_citations(spark, folder))


def articles_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return column_profile(read_raw(spark, folder, "articles"))


def citations_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return column_profile(read_raw(spark, folder, "citations"))


def impact_full_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return column_profile(read_raw(spark, folder, "impact_full"))


def impact_frac_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return column_profile(read_raw(spark, folder, "impact_frac"))


# Author job


def clean_authorships(spark: SparkSession, folder: str) -> DataFrame:
    """The de-duplicated author table, written and returned as stored."""
    stored = authors.run_author_job(_authors(spark, folder), new_work_path(spark, "author-job"), ("authorships_clean",))
    return stored["authorships_clean"]


def authorship_profile(spark: SparkSession, folder: str) -> DataFrame:
    return authors.authorship_profile(_authors(spark, folder))


def authorship_duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    return authors.authorship_duplicate_count(_authors(spark, folder))


def authorship_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return authors.authorship_duplicate_rows(_authors(spark, folder))


def author_breakdowns(spark: SparkSession, folder: str) -> DataFrame:
    return authors.author_breakdowns(_clean_authors(spark, folder))


def first_author_breakdowns(spark: SparkSession, folder: str) -> DataFrame:
    return authors.author_breakdowns(_first_authors(spark, folder))


def first_authors(spark: SparkSession, folder: str) -> DataFrame:
    """The first-author table, written and returned as stored."""
    stored = authors.run_author_job(_authors(spark, folder), new_work_path(spark, "author-job"), ("first_authors",))
    return stored["first_authors"]


def last_authors(spark: SparkSession, folder: str) -> DataFrame:
    """The last-author table, written and returned as stored."""
    stored = authors.run_author_job(_authors(spark, folder), new_work_path(spark, "author-job"), ("last_authors",))
    return stored["last_authors"]


def last_author_positions(spark: SparkSession, folder: str) -> DataFrame:
    return authors.last_author_positions(authors.analysis_columns(_authors(spark, folder)))


def repeated_last_authors(spark: SparkSession, folder: str) -> DataFrame:
    # The last-author table is read twice (key counts, rows): checkpoint it
    # once instead of de-duplicating and joining the authors twice.
    return authors.repeated_last_authors(authors.last_authors(_authors(spark, folder)).checkpoint())


def missing_affiliations(spark: SparkSession, folder: str) -> DataFrame:
    return authors.missing_affiliations(_first_authors(spark, folder))


# Impact job


def pseudo_h_full(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo h-index under full counting, written and returned as stored."""
    return impact.run_impact_job(read_table(spark, folder, "impact_full"), new_work_path(spark, "pseudo-h-full"))


def pseudo_h_frac(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo h-index under fractional counting, written and returned as stored."""
    return impact.run_impact_job(read_table(spark, folder, "impact_frac"), new_work_path(spark, "pseudo-h-frac"))


def pseudo_h_summary_full(spark: SparkSession, folder: str) -> DataFrame:
    return impact.pseudo_h_summary(_scores(spark, folder, "full"))


def pseudo_h_summary_frac(spark: SparkSession, folder: str) -> DataFrame:
    return impact.pseudo_h_summary(_scores(spark, folder, "frac"))


def pseudo_h_trimmed_full(spark: SparkSession, folder: str) -> DataFrame:
    return impact.pseudo_h_trimmed(_scores(spark, folder, "full"))


def pseudo_h_trimmed_frac(spark: SparkSession, folder: str) -> DataFrame:
    return impact.pseudo_h_trimmed(_scores(spark, folder, "frac"))


def impact_distribution_full(spark: SparkSession, folder: str) -> DataFrame:
    return impact.impact_distribution(_scores(spark, folder, "full"))


def impact_distribution_frac(spark: SparkSession, folder: str) -> DataFrame:
    return impact.impact_distribution(_scores(spark, folder, "frac"))


def pseudo_h_approx_median_full(spark: SparkSession, folder: str) -> DataFrame:
    return impact.pseudo_h_approx_median(_scores(spark, folder, "full"))


def pseudo_h_approx_median_frac(spark: SparkSession, folder: str) -> DataFrame:
    return impact.pseudo_h_approx_median(_scores(spark, folder, "frac"))


def author_h_index(spark: SparkSession, folder: str) -> DataFrame:
    return impact.author_h_index(_articles(spark, folder), _citations(spark, folder), _authors(spark, folder))


# Study


def article_author_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """The study table, written and returned as stored."""
    return study.run_study_job(
        _article_citations(spark, folder), _authors(spark, folder), _scores(spark, folder, "full"), new_work_path(spark, "study")
    )


def postprint_citation_model(spark: SparkSession, folder: str) -> DataFrame:
    table = study.article_author_dataset(
        _article_citations(spark, folder), _authors(spark, folder), _scores(spark, folder, "full")
    )
    return study.postprint_citation_model(table)


def institution_citation_impact(spark: SparkSession, folder: str) -> DataFrame:
    # The first-year table is read twice (standards of each year, articles).
    return study.institution_citation_impact(_article_citations(spark, folder).checkpoint(), _authors(spark, folder))


def gender_matched_citations(spark: SparkSession, folder: str) -> DataFrame:
    table = study.article_author_dataset(
        _article_citations(spark, folder), _authors(spark, folder), _scores(spark, folder, "full")
    )
    # The study table is read twice (numbers of citations, articles).
    return careers.gender_matched_citations(table.checkpoint())


def time_to_first_citation(spark: SparkSession, folder: str) -> DataFrame:
    return careers.time_to_first_citation(_articles(spark, folder), _citations(spark, folder), _authors(spark, folder))


def author_careers(spark: SparkSession, folder: str) -> DataFrame:
    return careers.author_careers(_articles(spark, folder), _authors(spark, folder))


def journal_citation_effect(spark: SparkSession, folder: str) -> DataFrame:
    return journals.journal_citation_effect(_articles(spark, folder), _article_citations(spark, folder))


def journal_impact_factors(spark: SparkSession, folder: str) -> DataFrame:
    return journals.journal_impact_factors(_articles(spark, folder), _citations(spark, folder))


# Linking job


def first_author_citations(spark: SparkSession, folder: str) -> DataFrame:
    """The linking job: stores the first-year table, reads it back, links
    it to the first authors, writes the link and returns the stored link."""
    work = new_work_path(spark, "link-job")
    citations.run_citation_job(
        _articles(spark, folder), _citations(spark, folder), f"{work}/citations", export_dois=False
    )
    return linking.run_link_job(
        f"{work}/citations/article_citations", _first_authors(spark, folder), f"{work}/first_author_citations"
    )


def first_author_citations_normalized(spark: SparkSession, folder: str) -> DataFrame:
    return _first_author_link(spark, folder, normalize_doi=True)


def first_author_citations_head30(spark: SparkSession, folder: str) -> DataFrame:
    return linking.head_ranked(_first_author_link(spark, folder), 30)


def repeated_first_author_rows(spark: SparkSession, folder: str) -> DataFrame:
    # The link is read twice (DOI counts, rows): checkpoint it once instead
    # of running the citation and author plans twice.
    return linking.repeated_doi_rows(_first_author_link(spark, folder).checkpoint())


def repeated_first_author_rows_head30(spark: SparkSession, folder: str) -> DataFrame:
    return linking.head_ranked(linking.repeated_doi_rows(_first_author_link(spark, folder).checkpoint()), 30)


def institution_first_year_citations(spark: SparkSession, folder: str) -> DataFrame:
    return linking.totals_by(_first_author_link(spark, folder), ["institution", "organization_enhanced_id"])


def country_first_year_citations(spark: SparkSession, folder: str) -> DataFrame:
    return linking.totals_by(_first_author_link(spark, folder), ["country"])


def country_normalized_first_year_citations(spark: SparkSession, folder: str) -> DataFrame:
    return linking.totals_by_folded_country(_first_author_link(spark, folder))


def last_author_citations(spark: SparkSession, folder: str) -> DataFrame:
    last = authors.last_authors(_authors(spark, folder))
    return linking.link_authors(_article_citations(spark, folder), last, extra=["author_seq"])


def last_author_institution_first_year_citations(spark: SparkSession, folder: str) -> DataFrame:
    last = authors.last_authors(_authors(spark, folder))
    link = linking.link_authors(_article_citations(spark, folder), last)
    return linking.totals_by(link, ["institution", "organization_enhanced_id"])


def doi_case_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    # First-author DOI codes are matched twice (exactly, then lower-cased).
    codes = _first_authors(spark, folder).select("doi_code").where("doi_code IS NOT NULL").distinct().checkpoint()
    return linking.doi_case_mismatches(_article_citations(spark, folder), codes)


def collaboration_first_year_citations(spark: SparkSession, folder: str) -> DataFrame:
    return linking.totals_by_collaboration(_article_citations(spark, folder), _clean_authors(spark, folder))


def first_year_citations_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return citations.totals_by_publication_year(_article_citations(spark, folder))


def last_author_impact_citations(spark: SparkSession, folder: str) -> DataFrame:
    last = authors.last_authors(_authors(spark, folder))
    link = linking.link_authors(_article_citations(spark, folder), last, extra=["author_seq"])
    return linking.impact_link(link, _scores(spark, folder, "full"), _scores(spark, folder, "frac"))


def first_author_impact_citations(spark: SparkSession, folder: str) -> DataFrame:
    return linking.impact_link(
        _first_author_link(spark, folder), _scores(spark, folder, "full"), _scores(spark, folder, "frac")
    )
