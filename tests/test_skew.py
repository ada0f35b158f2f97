"""A citation table where one article holds a third of all rows, checked
against a brute-force computation of the first-year rules in pandas."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from citelens.operators.duplicates import duplicate_copies
from citelens.plans import citations as cz


ARTICLE_SCHEMA = (
    "arxiv_id string, doi string, srcid string, preprint_date string, publication_date string, "
    "preprint_days double, pre_publication_n_cit bigint, post_publication_n_cit bigint"
)


def brute_force(articles: pd.DataFrame, citations: pd.DataFrame) -> dict:
    out = {}
    for a in articles.itertuples():
        if not (a.preprint_days >= 365 and a.publication_date <= "2016-12-31"):
            continue
        pub = dt.date.fromisoformat(a.publication_date)
        rows = citations[(citations.arxiv_id.str.lower() == a.arxiv_id.lower()) & citations.date.notna() & citations.cit_day.notna()]
        pre = post = 0
        first = None
        any_window = False
        for c in rows.itertuples():
            day = dt.date.fromisoformat(c.date[:10])
            in_pre = c.cit_day <= 365
            in_post = 0 <= (day - pub).days <= 365
            cit = 0 if pd.isna(c.cit) else int(c.cit)
            pre += cit if in_pre else 0
            post += cit if in_post else 0
            if in_pre or in_post:
                any_window = True
                if isinstance(c.doi, str) and (first is None or (day, c.doi) < first):
                    first = (day, c.doi)
        doi = (first[1] if first else None) if any_window else a.doi.lower()
        out[a.arxiv_id.lower()] = (doi, post, pre)
    return out


def hot_inputs(spark):
    """Articles and citation rows, pandas and Spark, with one hot article."""
    rng = np.random.default_rng(11)
    # Invented articles: one hot, many ordinary.
    ids = ["hot"] + [f"a{i}" for i in range(60)]
    articles = pd.DataFrame({
        "arxiv_id": ids,
        "doi": [f"10.9/{i.upper()}" for i in ids],
        "srcid": "s",
        "preprint_date": "2013-01-01",
        "publication_date": ["2014-06-01" if i % 7 else "2017-03-01" for i in range(len(ids))],
        "preprint_days": [400.0 if i % 5 else 200.0 for i in range(len(ids))],
        "pre_publication_n_cit": 0,
        "post_publication_n_cit": 0,
    })
    n = 9000
    hot = rng.random(n) < 1 / 3
    owner = np.where(hot, "HOT", rng.choice(ids[1:], n))
    offset = rng.integers(-20, 900, n)
    citations = pd.DataFrame({
        "arxiv_id": owner,
        "doi": np.where(rng.random(n) < 0.1, None, np.where(rng.random(n) < 0.5, "10.9/X", "10.9/y")),
        "date": [str(dt.date(2013, 1, 1) + dt.timedelta(days=int(d))) for d in offset],
        "cit_day": offset.astype(float),
        "cit": np.where(rng.random(n) < 0.05, np.nan, rng.integers(1, 4, n)),
    })
    citations.loc[rng.random(n) < 0.02, "cit_day"] = np.nan
    a = spark.createDataFrame(articles, ARTICLE_SCHEMA)
    c = spark.createDataFrame(
        [(r.arxiv_id, r.doi, r.date, None if pd.isna(r.cit_day) else int(r.cit_day), None if pd.isna(r.cit) else int(r.cit))
         for r in citations.itertuples()],
        "arxiv_id string, doi string, date string, cit_day bigint, cit bigint",
    )
    return articles, citations, a, c


def test_hot_article_matches_brute_force(spark):
    articles, citations, a, c = hot_inputs(spark)
    got = {r["arxiv_id"]: (r["doi"], r["postprint_citations_1styear"], r["preprint_citations_1styear"])
           for r in cz.first_year_citations(a, c).collect()}
    assert got == brute_force(articles, citations)
    # The hot article collapses to at most its distinct citation days.
    days = cz.article_days(cz.clean_citations(c)).where("arxiv_id = 'hot'").count()
    assert days <= citations[citations.arxiv_id == "HOT"][["date", "cit_day", "doi"]].drop_duplicates().shape[0]


def test_hot_duplicate_group_is_expanded_in_full(spark):
    rows = [("hot", 1)] * 250_000 + [("cold", i) for i in range(100)] + [("cold", 1)] * 3
    df = spark.createDataFrame(rows, "k string, v bigint")
    copies = duplicate_copies(df)
    counts = {(r["k"], r["v"]): r["count"] for r in copies.groupBy("k", "v").count().collect()}
    assert counts == {("hot", 1): 250_000, ("cold", 1): 4}
    assert copies.where("k = 'hot'").select("copies").distinct().collect()[0][0] == 250_000


def test_hot_article_streams_match_brute_force(spark):
    from pyspark.sql import functions as F

    from citelens.plans.incremental import CitationStore
    from citelens.session import new_work_path
    from citelens.streaming import first_year_stream, first_year_stream_to_store, read_stream_totals

    articles, citations, a, c = hot_inputs(spark)
    want = brute_force(articles, citations)
    work = new_work_path(spark, "test-hot-stream")
    inbox = f"{work}/inbox"
    part = F.pmod(F.xxhash64("date", "cit_day", "doi", "cit"), F.lit(3))
    for i in range(3):
        c.where(part == i).coalesce(1).write.mode("append").parquet(inbox)

    def rows(df):
        return {r["arxiv_id"]: (r["doi"], r["postprint_citations_1styear"], r["preprint_citations_1styear"]) for r in df.collect()}

    first_year_stream_to_store(spark, a, inbox, f"{work}/c1", f"{work}/store", files_per_batch=1).awaitTermination()
    assert rows(CitationStore(spark, f"{work}/store").table(a)) == want
    first_year_stream(spark, a, inbox, f"{work}/c2", f"{work}/out", files_per_batch=1).awaitTermination()
    assert rows(read_stream_totals(spark, a, f"{work}/out")) == want


def test_joins_deal_a_hot_key_over_tasks(spark):
    from citelens.operators.joins import spread_join

    rows = spark.range(3200).selectExpr("CASE WHEN id % 10 = 0 THEN id ELSE NULL END AS k", "id AS v")
    keyed = spark.createDataFrame([(None, "hot"), (10, "ten"), (7, "none")], "k long, name string")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    try:
        joined = spread_join(rows, keyed, {"k": "k"})
        sizes = joined.where("name = 'hot'").groupBy(F.spark_partition_id()).count().collect()
        assert joined.columns == ["k", "v", "name"] and joined.count() == 2881
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert len(sizes) >= 6 and max(r["count"] for r in sizes) < 1500


def test_equal_rows_of_one_key_are_dealt_over_tasks(spark):
    from citelens.operators.joins import spread_join

    rows = spark.range(10_000).selectExpr("'hot' AS k").unionByName(spark.range(50).selectExpr("concat('k', id) AS k"))
    keyed = rows.groupBy("k").count()
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    before = {name: spark.conf.get(name) for name in conf}
    for name, value in conf.items():
        spark.conf.set(name, value)
    try:
        for size in ("count", None):
            sizes = spread_join(rows, keyed, {"k": "k"}, size, shares=100).where("k = 'hot'").groupBy(F.spark_partition_id()).count().collect()
            assert sum(r["count"] for r in sizes) == 10_000 and len(sizes) > 20 and max(r["count"] for r in sizes) < 1500
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_a_repeated_eligible_id_stops_the_job_under_any_join(spark):
    row = ("A1", "10.9/x", "s", "2013-01-01", "2014-06-01", 400.0, 0, 0)
    articles = spark.createDataFrame([row, ("a1", *row[1:])], ARTICLE_SCHEMA)
    cited = spark.createDataFrame([("b", None, "2014-01-01", 3, 1)], "arxiv_id string, doi string, date string, cit_day bigint, cit bigint")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    for threshold in ("-1", "10m"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        with pytest.raises(Exception, match="occurs 2 times"):
            cz.window_totals(articles, cited, "pre").collect()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
