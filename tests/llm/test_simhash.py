"""SimHash classes against all pairs of small texts made up for the test."""

from __future__ import annotations

import re

import numpy as np
import xxhash

from citelens.llm import simhash
from citelens.llm.components import roots


def slow_fingerprint(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_classes(marks, keys, distance):
    """The smallest key of each row's component, by comparing all pairs."""
    reach = [{i} | {j for j in range(len(marks)) if (marks[i] ^ marks[j]).bit_count() <= distance} for i in range(len(marks))]
    least = list(keys)
    for _ in marks:
        least = [min((least[j] for j in r if least[j] is not None), default=None) for r in reach]
    return least


def texts():
    random = np.random.default_rng(4)
    word = lambda: "".join(random.choice(list("abcdeÄß"), 4))
    found = []
    for _ in range(12):
        base = [word() for _ in range(150)]
        for _ in range(6):
            copy = list(base)
            copy[random.integers(150)] = word()
            found.append(" ".join(copy))
    return found + [None, "", " \n\t", "One", "one", "two words", "A\x0bB\x1fc d e f g", "x " * 9000, found[0], found[0].upper()]


def test_classes_equal_all_pairs(spark):
    rows = [(i if i % 9 else None, t, "x", 1) for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, mark string, component_id int")
    got = simhash.simhash_classes(docs.repartition(3)).collect()
    marks = [slow_fingerprint(t) for _, t, *_ in rows]
    want = [(k, f"{m:016x}", c) for (k, *_), m, c in zip(rows, marks, slow_classes(marks, [r[0] for r in rows], 4))]
    order = lambda r: (r[1], r[0] is None, r[0] or 0)
    assert sorted(map(tuple, got), key=order) == sorted(want, key=order)
    assert len({c for *_, c in want}) < len(set(marks)) - 10


def test_frequent_keys_in_pieces_and_chains(spark):
    # Marks of few bits share most keys; each step of the chain flips three bits.
    random = np.random.default_rng(6)
    marks = {int(sum(1 << int(b) for b in random.integers(0, 40, 5))) for _ in range(300)}
    step, chain = 0, 2**63
    for i in range(40):
        chain ^= 7 << (i * 3 % 60)
        marks.add(chain)
    ordered = sorted(m - 2**64 if m >= 2**63 else m for m in marks)
    table = spark.createDataFrame([(m,) for m in ordered], "mark long")
    for distance, piece in ((4, 32), (4, 16_384), (2, 32)):
        found = dict(map(tuple, roots(simhash.close_marks(table, distance, piece)).collect()))
        want = slow_classes([m % 2**64 for m in ordered], ordered, distance)
        assert [found.get(m, m) for m in ordered] == want


def test_more_blocks_lose_no_pair(spark):
    a = 0x0123456789ABCDEF
    pairs = [a ^ sum(1 << int(b) for b in np.random.default_rng(i).choice(63, 4, replace=False)) for i in range(50)]
    for rows in (10, 10**7, 10**10, 10**13):
        keys = simhash.block_keys(simhash.F.col("mark"), rows, 4)
        first, *others = [set(r[0]) for r in spark.createDataFrame([(m,) for m in [a, *pairs]], "mark long").select(keys).collect()]
        assert all(first & other for other in others)


def test_long_paths_need_few_rounds(spark):
    links = spark.range(600).selectExpr("id AS a", "id + 1 AS b")
    found = roots(links.unionByName(spark.createDataFrame([(900, 901), (5, 5)], "a long, b long"))).collect()
    assert {(r["id"], r["root"]) for r in found} == {(i, 0) for i in range(1, 601)} | {(901, 900)}


def test_empty_table(spark):
    assert simhash.simhash_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
