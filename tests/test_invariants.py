"""Whole-table invariants of the reports, on the sample tables and on the
copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from citelens.plans import authors, citations, linking
from citelens.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} folder in the test data")
    return {t: read_table(spark, folder, t) for t in ("articles", "citations", "authorships")}


def test_one_row_per_cohort_article(tables):
    cohort = citations.cohort_of(tables["articles"])
    table = citations.first_year_citations(tables["articles"], tables["citations"])
    counts = table.agg(F.count("*").alias("rows"), F.count_distinct("arxiv_id").alias("ids")).first()
    assert counts["rows"] == counts["ids"] == cohort.count()
    assert table.where("preprint_citations_1styear IS NULL OR postprint_citations_1styear IS NULL").count() == 0


def test_coverage_classes_partition_the_cohort(tables):
    coverage = citations.citation_coverage(tables["articles"], tables["citations"])
    summary = {r["coverage"]: r["articles"] for r in citations.coverage_summary(coverage).collect()}
    assert set(summary) == set(citations.COVERAGE_CLASSES)
    assert sum(summary.values()) == coverage.count() == citations.cohort_of(tables["articles"]).count()
    # An article with no usable row in either window has zero totals.
    table = citations.first_year_citations(tables["articles"], tables["citations"])
    outside = coverage.where("coverage <> 'in_window'").join(table, "arxiv_id")
    assert outside.where("preprint_citations_1styear <> 0 OR postprint_citations_1styear <> 0").count() == 0


def test_dedup_removes_exactly_the_surplus_and_is_idempotent(tables):
    raw = tables["authorships"]
    clean = authors.clean_authorships(raw)
    surplus = authors.authorship_duplicate_count(raw).first()["surplus"]
    assert raw.count() - surplus == clean.count()
    assert clean.distinct().count() == clean.count()
    copies = authors.authorship_duplicate_rows(raw)
    groups = copies.groupBy(*[c for c in copies.columns if c != "copies"]).agg(F.count("*").alias("n"), F.max("copies").alias("k"))
    assert groups.where("n <> k OR k < 2").count() == 0
    assert copies.count() - groups.count() == surplus


def test_one_last_author_position_per_doi(tables):
    last = authors.last_authors(authors.clean_authorships(tables["authorships"]))
    positions = last.groupBy("doi_code").agg(F.count_distinct("author_seq").alias("n"))
    assert positions.where("n <> 1").count() == 0
    assert last.where("author_seq <> last_author_seq_in_article").count() == 0


def test_link_rows_are_max_of_one_and_matches(tables):
    table = citations.first_year_citations(tables["articles"], tables["citations"])
    first = authors.first_authors(authors.clean_authorships(tables["authorships"]))
    link = linking.link_authors(table, first)
    matches = (
        first.where("affiliation_seq = 1 AND doi_code IS NOT NULL")
        .groupBy(F.col("doi_code").alias("doi"))
        .agg(F.count("*").alias("m"))
    )
    expected = table.join(matches, "doi", "left").select("arxiv_id", F.greatest(F.lit(1), F.coalesce("m", F.lit(0))).alias("want"))
    got = link.groupBy("arxiv_id").agg(F.count("*").alias("got"))
    assert expected.join(got, "arxiv_id", "full").where("want IS NULL OR got IS NULL OR want <> got").count() == 0


@pytest.mark.parametrize("column", ["pre_publication_n_cit", "post_publication_n_cit"])
def test_histogram_counts_add_up(tables, column):
    hist = citations.cohort_histogram(tables["articles"], column).collect()
    cohort = citations.eligible_cohort(citations.clean_articles(tables["articles"]))
    assert len(hist) == 100
    assert sum(r["count"] for r in hist) == cohort.where(F.col(column).isNotNull()).count()
