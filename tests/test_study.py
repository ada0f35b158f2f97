"""The study table and what is computed from authors, against plain Python over
small tables made up for the test."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from citelens import jobs
from citelens.operators.least_squares import least_squares
from citelens.plans import study
from citelens.plans.citations import publication_event_study
from citelens.plans.impact import author_h_index
from citelens.schemas import ARTICLES, AUTHOR_COLUMNS, CITATIONS


def made(spark, declared, rows):
    """A table from rows that name only some of its columns."""
    schema = ", ".join(f"{c} {t}" for c, t in declared.items())
    return spark.createDataFrame([tuple(r.get(c) for c in declared) for r in rows], schema)


def article(key, **given):
    return {"arxiv_id": key, "doi": f"10.1/{key}", "preprint_date": "2012-01-01", "publication_date": "2014-01-01", "preprint_days": 731.0, **given}


def author(key, seq, cluster, **given):
    return {"doi_code": f"10.1/{key}", "author_seq": seq, "cluster_id": cluster, "affiliation_seq": 1, **given}


def test_one_author_for_each_role(spark):
    authorships = made(spark, AUTHOR_COLUMNS, [
        # Two first authors, the smaller one with two spellings of the DOI and two genders.
        author("a", 1, 9, gender="m"), author("a", 1, 5, gender="f", organization_enhanced="Z", country="é"),
        author("A", 1, 5, gender="m", organization_enhanced="A", country="Z"), author("a", 1, 5, affiliation_seq=2, organization_enhanced="no"),
        # The last position has no first affiliation, so there is no last author.
        author("a", 2, 3), author("a", 3, 4, affiliation_seq=2), author("a", None, 1),
        # One author in both roles, and an unknown one beside.
        author("b", 1, 7, gender="f"), author("b", 1, 7, gender="f"), author("b", 1, None, gender="m"),
        author("c", 1, None, gender="m"), {"doi_code": None, "author_seq": 1, "cluster_id": 2, "affiliation_seq": 1},
    ])
    found = {r["doi"]: r for r in study.author_roles(authorships).collect()}
    assert found["10.1/a"]["first"].asDict() == {"cluster_id": 5, "gender": None, "institutions": ["A", "Z"], "countries": ["Z", "é"]}
    assert found["10.1/a"]["last"] is None
    assert found["10.1/b"]["first"] == found["10.1/b"]["last"] and found["10.1/b"]["last"]["gender"] == "f"
    assert found["10.1/c"]["first"] is None and found["10.1/c"]["last"] is None and len(found) == 3


def test_study_has_every_article_once(spark, small):
    table = jobs.article_author_dataset(spark, small)
    assert table.count() == table.select("arxiv_id").distinct().count() == jobs.eligible_cohort(spark, small).count()


def test_h_index_of_a_very_productive_author(spark):
    random = np.random.default_rng(1)
    n = 3000
    counts = np.minimum(random.zipf(1.4, n), 5000)
    articles = made(spark, ARTICLES, [article(f"x{i}", doi=f"10.1/X{i // 2}") for i in range(n)] + [article("none")])
    citations = [{"arxiv_id": f"X{i}", "date": "2013-01-01", "cit_day": 1, "cit": int(c) - 1} for i, c in enumerate(counts)]
    citations += [{"arxiv_id": f"x{i}", "date": "2013-01-01", "cit_day": 1, "cit": 1} for i in range(n)]
    citations += [{"arxiv_id": "x0", "date": None, "cit_day": 1, "cit": 999}, {"arxiv_id": "none", "date": "2013-01-01", "cit_day": 1, "cit": -3}]
    owners = {0: range(n // 2), **{k: random.choice(n // 2, 40, replace=False).tolist() for k in range(1, 20)}}
    authorships = [author(f"x{d}", 1, k) for k, dois in owners.items() for d in dois] * 2 + [author("none", 1, 50), author("other", 1, 51)]
    got = author_h_index(articles, made(spark, CITATIONS, citations), made(spark, AUTHOR_COLUMNS, authorships))
    found = {r["cluster_id"]: tuple(r)[1:] for r in got.collect()}
    for k, dois in owners.items():
        own = sorted((int(counts[2 * d + j]) for d in dois for j in (0, 1)), reverse=True)
        h = sum(c >= place for place, c in enumerate(own, 1))
        assert found.pop(k) == (len(own), sum(own), h, pytest.approx(0.54 * math.sqrt(sum(own))))
    assert found == {50: (1, -3, 0, None)}


def test_publications_add_up(spark, small):
    impact = jobs.institution_citation_impact(spark, small).toPandas()
    table = jobs.first_year_citations(spark, small).select(F.lower("doi").alias("doi"))
    placed = jobs.clean_authorships(spark, small).where("organization_enhanced_id is not null").select(F.lower("doi_code").alias("doi")).distinct()
    assert impact.publications.sum() == pytest.approx(table.join(placed, "doi").count())
    assert impact.pp_top10.between(0, 1).all() and (impact.publications <= impact.articles).all()


def test_top_tenth_with_ties(spark):
    counts = [9, 5, 5, *[1] * 7, *[0] * 10]
    rows = [(f"a{i}", dt.date(2014, 5, 1), c) for i, c in enumerate(counts)] + [("b", dt.date(2015, 5, 1), 0)]
    table = spark.createDataFrame(rows, "arxiv_id string, publication_date date, postprint_citations_1styear bigint")
    # One of twenty has more than 5; three have more than 1.
    assert sorted(map(tuple, study.citation_standards(table).collect())) == [(2014, sum(counts) / 20, 5), (2015, 0, 0)]


def test_least_squares_equals_a_plain_fit(spark):
    random = np.random.default_rng(3)
    x = np.column_stack([random.normal(50, 0.1, 400), random.integers(0, 2, 400), random.exponential(3, 400)])
    y = x @ [2, -1, 0.3] + 7 + random.normal(size=400)
    df = spark.createDataFrame([(float(v), *map(float, r)) for v, r in zip(y, x)], "y double, a double, b double, c double").repartition(5)
    design = np.column_stack([np.ones(400), x])
    want, rest, *_ = np.linalg.lstsq(design, y, rcond=None)
    errors = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * rest[0] / 396)
    got = least_squares(df, "y", ["a", "b", "c"]).collect()
    assert [r["term"] for r in got] == ["intercept", "a", "b", "c"] and {r["n"] for r in got} == {400}
    assert [r["coefficient"] for r in got] == pytest.approx(want.tolist(), rel=1e-8)
    assert [r["std_error"] for r in got] == pytest.approx(errors.tolist(), rel=1e-8)
    for sql in ("a as b", "1.0 as b", "2 * a - c as b", "double('inf') as b"):
        dependent = least_squares(df.selectExpr("y", "a", sql, "c"), "y", ["a", "b", "c"]).collect()
        assert {(r["coefficient"], r["std_error"], r["n"]) for r in dependent} == {(None, None, 400)}
    assert {tuple(r)[1:] for r in least_squares(df.limit(4), "y", ["a", "b", "c"]).collect()} == {(None, None, 4)}
    assert {tuple(r)[1:] for r in least_squares(df.limit(0), "y", ["a", "b", "c"]).collect()} == {(None, None, 0)}


def test_model_over_the_study_table(spark, small):
    rows = jobs.article_author_dataset(spark, small).toPandas()
    known = rows[rows.first_gender.isin(["f", "m"]) & rows.last_gender.isin(["f", "m"]) & rows.first_pseudo_h.notna() & rows.last_pseudo_h.notna()]
    year = known.publication_date.map(lambda d: d.year) - 2010
    design = np.column_stack([
        np.ones(len(known)), np.log1p(known.preprint_citations_1styear), known.first_gender == "f", known.last_gender == "f",
        np.log1p(known.first_pseudo_h), np.log1p(known.last_pseudo_h), year,
    ]).astype(float)
    want = np.linalg.lstsq(design, np.log1p(known.postprint_citations_1styear), rcond=None)[0]
    got = jobs.postprint_citation_model(spark, small).collect()
    assert [r["term"] for r in got] == ["intercept", *study.PREDICTORS] and got[0]["articles"] == len(known) > 7
    assert [r["coefficient"] for r in got] == pytest.approx(want.tolist(), rel=1e-6, abs=1e-9)


def test_event_study_has_every_period(spark):
    articles = made(spark, ARTICLES, [article("a"), article("b"), article("late", publication_date="2018-01-01")])
    days = [("2014-01-01", 2), ("2014-01-30", 1), ("2013-12-31", None), ("2014-01-31", 5), ("2013-01-06", 7), ("2013-01-05", 9), ("2014-12-27", 9)]
    citations = made(spark, CITATIONS, [{"arxiv_id": "A", "date": d, "cit_day": 1, "cit": c} for d, c in days])
    got = {r["period"]: tuple(r)[1:] for r in publication_event_study(articles, citations).collect()}
    assert len(got) == 24 and {p: v for p, v in got.items() if v != (0, 0, 0)} == {0: (1, 3, 1.5), -1: (1, 0, 0), 1: (1, 5, 2.5), -12: (1, 7, 3.5)}
    empty = publication_event_study(articles.limit(0), citations).collect()
    assert len(empty) == 24 and {tuple(r)[1:] for r in empty} == {(0, 0, None)}
