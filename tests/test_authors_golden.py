"""Hand-derived cases for de-duplication, author roles and the links."""

from __future__ import annotations

import datetime as dt

import pytest

from citelens.operators.duplicates import duplicate_copies, duplicate_summary
from citelens.plans import authors, linking
from conftest import frame, rows

AUTHOR_TYPES = (
    "author_seq bigint, cluster_id bigint, affiliation_seq bigint, "
    "affiliation_organization_enhanced_seq bigint, organization_enhanced_id bigint, "
    "is_industry bigint, collaboration_type_no bigint"
)

# Invented author rows; `tag` is a surplus column the projection drops.
AUTHORSHIPS = """
doi_code,author_seq,cluster_id,full_name,gender,orcid,affiliation_seq,affiliation_organization_enhanced_seq,organization_enhanced_id,organization_enhanced,country,is_industry,collaboration_type_no,tag
10.1/a,1,1,Author One,f,,1,1,11,College X,UK,0,3,r1
10.1/a,1,1,Author One,f,,1,1,11,College X,UK,0,3,r2
10.1/a,1,1,Author One,f,,1,2,12,University X,UK,0,3,r3
10.1/a,1,1,Author One,f,,2,1,13,Firm Y,US,1,3,r4
10.1/a,2,2,Author Two,m,,1,1,11,College X,UK,0,3,r5
10.1/a,3,3,Author Three,,,1,1,14,Institute Z,DK,0,3,r6
10.1/b,1,4,Author Four,m,,1,1,14,Institute Z,DK,0,1,r7
10.1/c,1,5,Author Five,f,,,,,,,,1,r8
10.1/d,,,,,,,,,,,,1,r9
,1,6,Author Six,m,,1,1,11,College X,UK,0,1,r10
10.1/a,3,3,Author Three,,,2,1,13,Firm Y,US,1,3,r11
"""


@pytest.fixture(scope="module")
def raw(spark):
    return frame(spark, AUTHORSHIPS, AUTHOR_TYPES)


@pytest.fixture(scope="module")
def tagged(raw):
    """Clean rows, each traced back to the tag of its first raw row."""
    clean = authors.clean_authorships(raw)
    return clean, {tuple(r[:13]): r["tag"] for r in raw.collect()[::-1]}


def tags(df, lookup):
    return sorted(lookup[tuple(r[:13])] for r in df.collect())


def test_duplicates(raw):
    projected = authors.analysis_columns(raw)
    assert rows(duplicate_summary(projected)) == [(11, 10, 1)]
    assert duplicate_copies(projected).count() == 2
    assert authors.clean_authorships(raw).count() == 10
    twice = authors.clean_authorships(authors.clean_authorships(raw))
    assert twice.count() == 10


def test_breakdowns(raw):
    counts = {(c, v): n for c, v, n in authors.author_breakdowns(authors.clean_authorships(raw)).collect()}
    assert {v: n for (c, v), n in counts.items() if c == "gender"} == {"f": 4, "m": 3}
    assert {v: n for (c, v), n in counts.items() if c == "country"} == {"UK": 4, "DK": 2, "US": 2}
    assert counts[("is_industry", "1")] == 2


def test_roles(tagged):
    clean, lookup = tagged
    assert tags(authors.first_authors(clean), lookup) == ["r1", "r10", "r3", "r4", "r7", "r8"]
    last = authors.last_authors(clean)
    assert tags(last, lookup) == ["r11", "r6", "r7", "r8"]
    assert tags(authors.repeated_last_authors(last), lookup) == ["r11", "r6"]
    assert tags(authors.missing_affiliations(authors.first_authors(clean)), lookup) == ["r8"]
    positions = dict(rows(authors.last_author_positions(clean)))
    assert positions == {"10.1/a": 3, "10.1/b": 1, "10.1/c": 1}


def test_link_fans_out_and_keeps_unmatched(spark, tagged):
    clean, _ = tagged
    D = dt.date(2015, 1, 1)
    articles = spark.createDataFrame(
        [
            ("0704.0010", "10.1/a", 96, D, D, 7),
            ("hep-th/01", "10.1/B", 5, D, D, 5),
            ("c", "10.1/c", 0, D, D, 3),
            ("x", None, 0, D, D, 0),
        ],
        "arxiv_id string, doi string, postprint_citations_1styear bigint, preprint_date date, "
        "publication_date date, preprint_citations_1styear bigint",
    )
    first = authors.first_authors(clean)
    link = linking.link_authors(articles, first)
    per_article = {}
    for r in link.collect():
        per_article.setdefault(r["arxiv_id"], []).append(r["organization_enhanced_id"])
    assert sorted(per_article["0704.0010"]) == [11, 12]
    assert per_article["hep-th/01"] == [None]  # case differs: no exact match
    assert per_article["c"] == [None]  # the first author has no first affiliation
    assert per_article["x"] == [None]
    normalized = linking.link_authors(articles, first, normalize_doi=True)
    assert [r["doi"] for r in normalized.where("arxiv_id = 'hep-th/01'").collect()] == ["10.1/B"]
    assert normalized.where("arxiv_id = 'hep-th/01' and cluster_id = 4").count() == 1
    assert rows(linking.doi_case_mismatches(articles, first)) == [("hep-th/01", "10.1/B", "10.1/b")]
    repeated = linking.repeated_doi_rows(link)
    assert sorted(r["rows_for_doi"] for r in repeated.collect()) == [2, 2]
    by_institution = {r[0]: r[2:] for r in linking.totals_by(link, ["institution", "organization_enhanced_id"]).collect()}
    assert by_institution == {"College X": (1, 7, 96), "University X": (1, 7, 96)}
    head = linking.head_ranked(link, 3).collect()
    assert [r["rank"] for r in head] == [1, 2, 3]
    assert [r["organization_enhanced_id"] for r in head[:2]] == [11, 12]


def test_folded_country_totals(spark):
    # Made-up link rows: one article seen under two spellings of one country.
    link = frame(
        spark,
        """
arxiv_id,country,preprint_citations_1styear,postprint_citations_1styear
a,UK,1,2
a, uk ,1,2
b,Uk,3,4
c,United Kingdom,5,6
d,  ,7,8
e,,9,10
""",
        "preprint_citations_1styear bigint, postprint_citations_1styear bigint",
    )
    got = sorted(map(tuple, linking.totals_by_folded_country(link).collect()))
    assert got == [("uk", 2, 4, 6), ("united kingdom", 1, 5, 6)]
