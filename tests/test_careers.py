"""Careers, waiting times, matched articles and journals, against plain Python
over small tables made up for the test."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from citelens.plans import careers, journals
from citelens.schemas import ARTICLES, AUTHOR_COLUMNS, CITATIONS

FIRST_YEAR = "arxiv_id string, publication_date date, preprint_citations_1styear bigint, postprint_citations_1styear bigint"


def made(spark, declared, rows):
    """A table from rows that name only some of its columns."""
    schema = ", ".join(f"{c} {t}" for c, t in declared.items())
    return spark.createDataFrame([tuple(r.get(c) for c in declared) for r in rows], schema)


def article(key, **given):
    return {"arxiv_id": key, "doi": f"10.1/{key}", "preprint_date": "2012-01-01", "publication_date": "2014-01-01", "preprint_days": 731.0, **given}


def author(key, seq, cluster, **given):
    return {"doi_code": f"10.1/{key}", "author_seq": seq, "cluster_id": cluster, "affiliation_seq": 1, **given}


def test_career_of_an_author(spark):
    articles = made(spark, ARTICLES, [
        article("a"), article("a2", doi="10.1/A", publication_date="2010-05-01"), article("b", publication_date="2016-01-01"), article("c", doi=None),
    ])
    authorships = made(spark, AUTHOR_COLUMNS, [
        author("a", 1, 1), author("A", 1, 1, affiliation_seq=2), author("a", 2, 2), author("a", 3, None), author("a", None, 3),
        author("b", 1, 1), author("other", 1, 9),
    ])
    got = {r["cluster_id"]: tuple(r)[1:] for r in careers.author_careers(articles, authorships).collect()}
    # The last place of the first work belongs to an unknown author.
    assert got == {1: (2, 2010, 2016, 2, 1, 2016, 2), 2: (1, 2010, 2010, 0, 0, None, 2), 3: (1, 2010, 2010, 0, 0, None, 2)}


@pytest.mark.parametrize("widely_met", [0, 40, careers.WIDELY_MET])
def test_coauthors_equal_all_pairs(spark, widely_met):
    random = np.random.default_rng(3)
    teams = {f"w{i}": {int(a) for a in random.integers(1, 30, random.integers(1, 9))} for i in range(40)}
    authorships = [author(w, i, a) for w, team in teams.items() for i, a in enumerate(team, 1) for _ in range(2)]
    got = careers.author_careers(
        made(spark, ARTICLES, [article(w) for w in teams]), made(spark, AUTHOR_COLUMNS, authorships), widely_met
    )
    want = {a: len(set().union(*[t for t in teams.values() if a in t])) - 1 for a in set().union(*teams.values())}
    assert {r["cluster_id"]: r["coauthors"] for r in got.collect()} == want


def test_waiting_times_count_uncited_articles(spark):
    articles = made(spark, ARTICLES, [article(k, preprint_date=d) for k, d in zip("abcde", ["2012-01-01"] * 4 + ["2012-01-09"])])
    days = [("a", -4, 1), ("b", 5, 2), ("b", 3, 0), ("c", 7, 1), ("e", 2, None), ("x", 9, 1)]
    citations = made(spark, CITATIONS, [{"arxiv_id": k, "date": "2012-01-11", "cit_day": d, "cit": c} for k, d, c in days])
    authorships = made(spark, AUTHOR_COLUMNS, [author(k, 1, 1, gender="f") for k in "ABCDE"] + [author("a", 2, 1, gender="m")])
    got = sorted(tuple(r) for r in careers.time_to_first_citation(articles, citations, authorships).collect())
    # d is followed for 10 days, e for 2: it has left before day 5.
    assert [r[:4] for r in got] == [("f", 0, 5, 1), ("f", 5, 3, 1), ("f", 7, 2, 1)]
    assert [r[4] for r in got] == pytest.approx([4 / 5, 4 / 5 * 2 / 3, 4 / 5 * 2 / 3 / 2])
    assert careers.time_to_first_citation(articles, citations.limit(0), authorships).count() == 0


def test_matches_equal_all_pairs(spark):
    random = np.random.default_rng(5)
    rows = [
        (f"a{i}", dt.date(2013 + int(random.integers(3)), 2, 1), int(random.zipf(1.5) % 500) - 1, int(random.integers(50)), g)
        for i, g in enumerate(random.choice(["f", "m", "u"], 600).tolist())
    ] + [("lone", dt.date(2001, 1, 1), 4, 5, "f"), ("unknown", dt.date(2013, 1, 1), 4, 5, None)]
    study = spark.createDataFrame(rows, f"{FIRST_YEAR}, first_gender string")
    got = {r["arxiv_id"]: tuple(r)[4:] for r in careers.gender_matched_citations(study).collect()}
    for key, day, pre, _, gender in rows:
        if gender == "f":
            men = [(abs(p - pre), post) for _, d, p, post, g in rows if g == "m" and d.year == day.year]
            near = [post for distance, post in men if distance == min(men)[0]]
            want = (min(men)[0], len(near), pytest.approx(sum(near) / len(near))) if men else (None, 0, None)
            assert got.pop(key) == want
    assert not got


def test_journal_effects_equal_a_fit_with_a_column_for_each_journal(spark):
    random = np.random.default_rng(6)
    n, names = 400, ["10.1/x", "10.1/y", "10.2/z", "plain"]
    of = np.append(random.integers(0, 3, n - 1), 3)
    pre, post, year = random.integers(0, 40, n), random.integers(0, 40, n), random.integers(2013, 2017, n)
    dois = [names[j] + (f".{i}.7" if j < 3 else "") for i, j in enumerate(of)]
    articles = made(spark, ARTICLES, [article(f"k{i}", doi=d.upper()) for i, d in enumerate(dois)] + [article("none", doi=None)])
    rows = [(f"k{i}", dt.date(int(year[i]), 3, 1), int(pre[i]), int(post[i])) for i in range(n)]
    table = spark.createDataFrame([*rows, ("none", dt.date(2014, 1, 1), 1, 1)], FIRST_YEAR)
    design = np.column_stack([np.log1p(pre), year - 2015, of[:, None] == np.arange(4)]).astype(float)
    own = np.linalg.lstsq(design, np.log1p(post), rcond=None)[0][2:]
    counts = np.bincount(of)
    got = {r["journal"]: (r["articles"], r["effect"]) for r in journals.journal_citation_effect(articles, table).collect()}
    assert got == {names[j]: (counts[j], pytest.approx(own[j] - own @ counts / n, abs=1e-9)) for j in range(4)}
    one_year = table.withColumn("publication_date", F.lit(dt.date(2014, 1, 1)))
    assert {r["effect"] for r in journals.journal_citation_effect(articles, one_year).collect()} == {None}
    assert journals.journal_citation_effect(articles, table.limit(0)).count() == 0


def test_impact_factor_windows(spark):
    articles = made(spark, ARTICLES, [
        article("a", doi="10.1/J.1", publication_date="2010-01-01"), article("b", doi="10.1/j.2", publication_date="2011-01-01"), article("c", doi="10.1/j.2", publication_date="2005-12-31"),
    ])
    dates = [("2010-01-01", 1), ("2010-01-01", 1), ("2012-12-31", 2), ("2013-01-01", 9), ("2009-12-31", 9), ("2010-02-01", None)]
    citations = made(spark, CITATIONS, [{"arxiv_id": "A", "date": d, "cit_day": 1, "cit": c} for d, c in dates])
    got = sorted(tuple(r) for r in journals.journal_impact_factors(articles, citations).collect())
    assert got == [("10.1/j", 2010, 1, 4, 4.0), ("10.1/j", 2015, 1, 0, 0.0)]
