"""Hand-derived cases for the first-year citation windows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from citelens.plans import citations as cz
from conftest import frame, rows

ARTICLE_TYPES = (
    "arxiv_id string, doi string, srcid string, preprint_date string, publication_date string, "
    "preprint_days double, pre_publication_n_cit bigint, post_publication_n_cit bigint"
)
CITATION_TYPES = "arxiv_id string, doi string, date string, cit_day bigint, cit bigint"

# Invented articles and citation days, each chosen to pin one rule.
ARTICLES = """
arxiv_id,doi,srcid,preprint_date,publication_date,preprint_days,pre_publication_n_cit,post_publication_n_cit
0704.0010,10.1/A,1,2013-01-01,2015-01-01,730,31,224
Hep-TH/01,10.1/B,1,2013-01-01,2014-01-01,365.0,0,5
c,10.1/c,1,2013-01-01,2015-01-01,730,3,0
d,10.1/d,2,2013-01-01,2015-01-01,730,0,6
e,10.1/E,2,2013-01-01,2015-01-01,730,9,0
f,10.1/f,2,2015-12-31,2016-12-31 00:00:00,366,0,0
g,10.1/g,3,2013-01-01,2015-01-01,730,0,0
h,10.1/h,3,2013-01-01,2013-12-31,364.9,1,0
i,10.1/H,3,2015-01-01,2017-01-01,731,0,0
"""

# Counts of the first article are powers of two, so a wrong total points
# at the wrong boundary.
CITATIONS = """
arxiv_id,doi,date,cit_day,cit
0704.0010,10.1/a,2012-12-31,-1,1
0704.0010,10.1/a,2013-01-01,0,2
0704.0010,10.1/a,2014-01-01,365,4
0704.0010,10.1/a,2014-01-02,366,8
0704.0010,10.1/a,2014-12-31,729,16
0704.0010,10.1/a,2015-01-01,730,32
0704.0010,10.1/a,2016-01-01,1095,64
0704.0010,10.1/a,2016-01-02,1096,128
HEP-th/01,10.1/B,2014-01-01,365,5
c,,2013-01-11,10,3
c,10.1/c,2013-01-12,11,
d,10.1/d,2015-01-11,740,6
e,10.1/E,2014-05-16,500,9
g,10.1/g,,10,7
g,10.1/g,2013-01-11,,7
h,10.1/h,2013-01-11,10,1
z,10.1/z,2013-01-11,10,1
"""

D = dt.date
EXPECTED = [
    ("0704.0010", "10.1/a", 96, D(2013, 1, 1), D(2015, 1, 1), 7),
    ("d", "10.1/d", 6, D(2013, 1, 1), D(2015, 1, 1), 0),
    ("hep-th/01", "10.1/B", 5, D(2013, 1, 1), D(2014, 1, 1), 5),
    ("c", "10.1/c", 0, D(2013, 1, 1), D(2015, 1, 1), 3),
    ("g", "10.1/g", 0, D(2013, 1, 1), D(2015, 1, 1), 0),
    ("f", "10.1/f", 0, D(2015, 12, 31), D(2016, 12, 31), 0),
    ("e", "10.1/e", 0, D(2013, 1, 1), D(2015, 1, 1), 0),
]


@pytest.fixture(scope="module")
def inputs(spark):
    return frame(spark, ARTICLES, ARTICLE_TYPES), frame(spark, CITATIONS, CITATION_TYPES)


def test_first_year_citations_golden(inputs):
    articles, citations = inputs
    result = cz.ranked(cz.first_year_citations(articles, citations))
    assert [tuple(r) for r in result.collect()] == EXPECTED


def test_coverage_classes(inputs):
    articles, citations = inputs
    coverage = dict(rows(cz.citation_coverage(articles, citations)))
    assert coverage == {
        "0704.0010": "in_window", "d": "in_window", "hep-th/01": "in_window", "c": "in_window",
        "g": "never_cited", "f": "never_cited", "e": "outside_window",
    }
    summary = dict(rows(cz.coverage_summary(cz.citation_coverage(articles, citations))))
    assert summary == {"in_window": 4, "outside_window": 1, "never_cited": 2}


def test_window_totals_and_overlap(inputs):
    articles, citations = inputs
    pre = {r[0]: (r[1], r[4]) for r in cz.window_totals(articles, citations, "pre").collect()}
    assert pre == {"0704.0010": ("10.1/a", 7), "hep-th/01": ("10.1/B", 5), "c": ("10.1/c", 3)}
    post = {r[0]: r[4] for r in cz.window_totals(articles, citations, "post").collect()}
    assert post == {"0704.0010": 96, "hep-th/01": 5, "d": 6}
    # hep-th/01 is cited on its publication day, a full year after posting.
    assert rows(cz.window_overlap(articles, citations)) == [("hep-th/01", 1, 5)]


def test_published_dois_before_cohort(inputs):
    articles, _ = inputs
    dois = [r[0] for r in cz.published_dois(articles).collect()]
    assert len(dois) == 8 and "10.1/h" in dois


def test_timeline_offsets(inputs):
    articles, citations = inputs
    timeline = cz.citation_timeline(articles, citations).where(F.col("arxiv_id") == "0704.0010")
    got = [(r["days_from_preprint_posted"], r["days_from_publication"]) for r in timeline.collect()]
    assert got[0] == (-1, -731) and got[-1] == (1096, 366) and len(got) == 8


def test_earliest_doi_rule(spark):
    """The in-window DOI is the earliest-dated one with a DOI; a tie on the
    date goes to the smaller DOI; uncited in-window articles keep theirs."""
    articles = frame(
        spark,
        "arxiv_id,doi,srcid,preprint_date,publication_date,preprint_days,pre_publication_n_cit,post_publication_n_cit\n"
        "x,10.1/X,1,2013-01-01,2015-01-01,730,0,0\n",
        ARTICLE_TYPES,
    )
    citations = frame(
        spark,
        "arxiv_id,doi,date,cit_day,cit\n"
        "x,10.1/zz,2013-03-01,59,1\nx,10.1/yy,2013-03-01,59,1\nx,,2013-02-01,31,1\nx,10.1/aa,2015-06-01,881,1\n",
        CITATION_TYPES,
    )
    assert rows(cz.first_year_citations(articles, citations).select("doi")) == [("10.1/yy",)]


@pytest.mark.parametrize(
    "column, value",
    [("preprint_days", None), ("preprint_days", "nan"), ("publication_date", "2015-02-30"), ("preprint_date", "01/02/2013")],
)
def test_bad_article_rows_stop_the_job(inputs, column, value):
    articles, citations = inputs
    # An ineligible article (h) carries the bad value: the whole table is checked.
    bad = articles.withColumn(
        column, F.when(F.col("arxiv_id") == "h", F.lit(value).cast(articles.schema[column].dataType)).otherwise(F.col(column))
    )
    with pytest.raises(PySparkException):
        cz.first_year_citations(bad, citations).collect()


def test_bad_citation_date_stops_the_job(inputs):
    articles, citations = inputs
    bad = citations.withColumn("date", F.when(F.col("arxiv_id") == "z", F.lit("2013-13-01")).otherwise(F.col("date")))
    with pytest.raises(PySparkException):
        cz.clean_citations(bad).collect()


def test_bad_date_on_a_row_without_offset_stops_the_job(inputs):
    articles, citations = inputs
    # Made-up unparsable date on a row that is dropped for its null offset.
    bad = citations.withColumn(
        "date", F.when(F.col("cit_day").isNull(), F.lit("31/12/2013")).otherwise(F.col("date"))
    )
    with pytest.raises(PySparkException):
        cz.clean_citations(bad).collect()


def test_repeated_eligible_id_stops_the_job(inputs):
    articles, citations = inputs
    twice = articles.unionByName(articles.where(F.col("arxiv_id") == "d").withColumn("arxiv_id", F.lit("D")))
    with pytest.raises(PySparkException, match="occurs 2 times"):
        cz.first_year_citations(twice, citations).collect()


def test_missing_column_fails(inputs):
    articles, citations = inputs
    with pytest.raises(ValueError, match="srcid"):
        cz.first_year_citations(articles.drop("srcid"), citations)


def test_clean_articles_truncates_and_drops_time(inputs):
    articles, _ = inputs
    cleaned = {r["arxiv_id"]: r for r in cz.clean_articles(articles).collect()}
    assert cleaned["h"]["preprint_days"] == 364
    assert cleaned["f"]["publication_date"] == D(2016, 12, 31)
    assert cleaned["hep-th/01"]["doi"] == "10.1/b"
