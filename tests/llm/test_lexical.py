"""Ranked search against scoring every document for every query, over small
texts made up for the test."""

from __future__ import annotations

import re
from math import floor, log

import numpy as np

from citelens.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def slow_terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def slow_ranking(docs, queries, top=20):
    held = [(k, slow_terms(t)) for k, t in docs]
    n_docs, length = sum(bool(t) for _, t in held), sum(len(t) for _, t in held)
    df = {}
    for _, found in held:
        for t in set(found):
            df[t] = df.get(t, 0) + 1
    out = []
    for item, text in queries:
        scored = []
        for key, found in held:
            if key is None or not found:
                continue
            m = 75 + 25 * len(found) * n_docs // length
            score = 0
            for t in slow_terms(text):
                if tf := found.count(t):
                    score += floor(1000 * log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * tf // (1000 * tf + 12 * m))
            if score > 0:
                scored.append((-score, key))
        out += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def made_up(docs=900):
    random = np.random.default_rng(2)
    words = np.array([f"w{i}" for i in range(300)] + ["the", "Ähre", "été", "x1"])
    share = 1 / np.arange(1, len(words) + 1)
    text = lambda n: ", ".join(random.choice(words, n, p=share / share.sum()))
    rows = [(i, text(random.integers(1, 60))) for i in range(docs)]
    rows += [(docs, None), (docs + 1, ""), (docs + 2, "-- !"), (None, text(30)), (docs + 3, "THE w1\x00w2\x7fw3 " * 3000), (7, rows[7][1]), (docs + 4, rows[3][1])]
    queries = [(i, text(random.integers(1, 25))) for i in range(30)] + [(40, None), (41, "..."), (42, "unseen words"), (43, rows[5][1]), (44, "w1 w1 w1 the the")]
    return rows, queries


def test_terms():
    for text in ("A-b_c1\x7f\x00d e É ÉÀ\x85f g", "", None, "ONE two\tthree"):
        assert [t.decode() for t in lexical.terms(None if text is None else text.encode())] == slow_terms(text)


def test_ranking_equals_scoring_everything(spark, monkeypatch):
    rows, queries = made_up()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, score int, term string").repartition(3)
    items = spark.createDataFrame([(*q, 1) for q in queries], "item_id long, text string, rank int")
    want = slow_ranking(rows, queries)
    assert sorted(map(tuple, lexical.rank_documents(docs, items).collect())) == want
    monkeypatch.setattr(lexical, "QUERY_TERMS", 150)  # several passes
    assert sorted(map(tuple, lexical.rank_documents(docs, items).collect())) == want


def test_blocks_are_skipped_and_nothing_is_lost():
    rows, queries = made_up(3000)
    vocabulary = {}
    for _, text in queries:
        for t in lexical.terms((text or "").encode()):
            vocabulary.setdefault(t, len(vocabulary))
    held = [(k, t) for k, t in ((k, lexical.terms((t or "").encode())) for k, t in rows) if k is not None and t]
    counted = [{vocabulary[t]: found.count(t) for t in found if t in vocabulary} for _, found in held]
    df = np.bincount([t for c in counted for t in c], minlength=len(vocabulary))
    weights = np.floor(1000 * np.log((2 * len(held) + 2) / (2 * df + 1))).astype(np.int64)
    corpus = lexical.Corpus(len(held), sum(len(t) for _, t in held), weights)
    batch = lexical.Batch(lexical.pa.RecordBatch.from_pydict({
        "key": [k for k, _ in held], "n": [len(t) for _, t in held],
        "term": lexical.pa.array([list(c) for c in counted], lexical.pa.list_(lexical.pa.int32())),
        "tf": lexical.pa.array([list(c.values()) for c in counted], lexical.pa.list_(lexical.pa.int64())),
    }), corpus)
    seen, whole = [], batch.scores
    batch.scores = lambda docs, wanted: seen.append(len(docs)) or whole(docs, wanted)
    common = lexical.Query(1, np.array([vocabulary[t] for t in (b"w0", b"w1", b"w40")]), np.array([1, 1, 1]))
    best = lexical.Best(20)
    lexical.search_batch(batch, common, best)
    wanted = np.zeros(len(vocabulary), np.int64)
    wanted[common.terms] = 1
    docs = np.flatnonzero(batch.lengths)
    every = lexical.Best(20)
    every.add(batch.keys[docs], whole(docs, wanted))
    assert (best.keys == every.keys).all() and (best.scores == every.scores).all()
    assert sum(seen) < len(held) / 2


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical.rank_documents(none, some).count() == 0
    assert lexical.rank_documents(some.withColumnRenamed("item_id", "doc_id"), none.withColumnRenamed("doc_id", "item_id")).count() == 0
