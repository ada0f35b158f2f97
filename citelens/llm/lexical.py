"""Ranked lexical search with blocked posting lists.

Documents are scored by the terms that they share with a query, rarer terms
counting more and long documents less. All of it is integer arithmetic.

Tasks search the documents they read, a batch at a time. A batch has a posting
list for every term, cut into blocks of similar documents (each joins the
nearest of some documents of the list, by a short projection of its term
weights). A block's summary holds the largest weight of every term in it, so a
query's score of the summary is at least that of any document in the block.
A query visits the lists of its terms, strongest first, and skips a block when
the summary's score is below that of the worst document found so far. What an
earlier list has shown can be left out of a later bound: a document with an
earlier term was met there. No document that belongs in the result is skipped.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citelens.llm.storage import stored

TOP = 20
BATCH_ROWS = 4096
BLOCK_DOCS = 64
SKETCH = 16
KEPT_LISTS = 64  # blocked lists that a task holds at a time
QUERY_TERMS = 500_000  # terms of the queries that are answered in one pass

# Terms are runs of ASCII letters and digits and of all other characters; A-Z are lower-cased.
SEPARATED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return (text or b"").translate(SEPARATED).split()


@dataclass
class Query:
    key: int
    terms: np.ndarray
    counts: np.ndarray


def query_passes(queries: DataFrame, key: str, text: str) -> Iterator[tuple[dict[bytes, int], list[Query]]]:
    """The vocabulary and the queries of each pass over the documents."""
    rows = queries.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").cast("binary").alias("text"))
    vocabulary: dict[bytes, int] = {}
    found: list[Query] = []
    size = 0
    for row in rows.where("key is not null").distinct().toLocalIterator():
        counts = Counter(terms(row["text"]))
        places = [vocabulary.setdefault(t, len(vocabulary)) for t in counts]
        found.append(Query(row["key"], np.array(places, np.int64), np.array(list(counts.values()), np.int64)))
        size += len(places)
        if size > QUERY_TERMS:
            yield vocabulary, found
            vocabulary, found, size = {}, [], 0
    if found:
        yield vocabulary, found


def postings(docs: DataFrame, key: str, text: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """``key``; ``n``, the number of terms of a document; and how often it has
    each term of the vocabulary (``term``, ``tf``). Documents without any term
    are left out."""
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").cast("binary").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, places, counts = [], [], [], []
            for one, text in zip(batch.column("key").to_pylist(), batch.column("text")):
                found = terms(text.as_py())
                if found:
                    held = [(vocabulary[t], n) for t, n in Counter(found).items() if t in vocabulary]
                    keys.append(one)
                    sizes.append(len(found))
                    places.append([t for t, _ in held])
                    counts.append([n for _, n in held])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), pa.array(places, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                ["key", "n", "term", "tf"],
            )

    return rows.mapInArrow(count, "key long, n long, term array<int>, tf array<long>")


@dataclass
class Corpus:
    """What a score needs to know of all documents."""

    docs: int
    length: int
    weights: np.ndarray  # of each term

    @staticmethod
    def measure(held: DataFrame, size: int) -> Corpus:
        docs, length = held.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        weights = np.zeros(size, np.int64)
        for term, n in held.select(F.explode("term").alias("term")).groupBy("term").count().toLocalIterator():
            weights[term] = floor(1000 * log((2 * docs + 2) / (2 * n + 1)))
        return Corpus(docs, length, weights)

    def impacts(self, n: np.ndarray, term: np.ndarray, tf: np.ndarray) -> np.ndarray:
        """What a term adds to the score of a document of ``n`` terms."""
        slope = 75 + 25 * n * self.docs // self.length
        return self.weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * slope))


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``lengths`` many, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


class Batch:
    """Some documents with a posting list for every term."""

    def __init__(self, rows: pa.RecordBatch, corpus: Corpus):
        self.keys = rows.column("key").to_numpy()
        column = rows.column("term")
        self.lengths = np.diff(column.offsets.to_numpy()).astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.term = column.flatten().to_numpy()
        self.vocabulary = len(corpus.weights)
        n = np.repeat(rows.column("n").to_numpy(), self.lengths)
        self.impact = corpus.impacts(n, self.term, rows.column("tf").flatten().to_numpy())
        order = np.argsort(self.term, kind="stable")
        self.listed = np.repeat(np.arange(len(self.keys)), self.lengths)[order]
        self.bounds = np.searchsorted(self.term[order], np.arange(self.vocabulary + 1))
        self.largest = np.zeros(self.vocabulary, np.int64)
        np.maximum.at(self.largest, self.term, self.impact)
        self.sketches = self.sketched()
        self.blocks = lru_cache(KEPT_LISTS)(self.blocks)

    def sketched(self) -> np.ndarray:
        """A short projection of each document's impacts, of length one."""
        directions = np.random.default_rng(13).choice(np.array([-1, 1], np.float32), (self.vocabulary, SKETCH))
        found = np.zeros((len(self.keys), SKETCH), np.float32)
        held = np.flatnonzero(self.lengths)
        if len(held):
            found[held] = np.add.reduceat(directions[self.term] * self.impact[:, None].astype(np.float32), self.starts[held])
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The documents of a posting list, the block of each, and the largest
        impact of every term in each block."""
        docs = self.listed[self.bounds[term] : self.bounds[term + 1]]
        centres = docs[:: BLOCK_DOCS]
        block = np.argmax(self.sketches[docs] @ self.sketches[centres].T, axis=1)
        summary = np.zeros((len(centres), self.vocabulary), np.int64)
        held = runs(self.starts[docs], self.lengths[docs])
        np.maximum.at(summary, (np.repeat(block, self.lengths[docs]), self.term[held]), self.impact[held])
        return docs, block, summary

    def scores(self, docs: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Whole scores of documents, ``wanted`` being the query's number of
        occurrences of every term."""
        lengths = self.lengths[docs]
        held = runs(self.starts[docs], lengths)
        return np.add.reduceat(wanted[self.term[held]] * self.impact[held], np.cumsum(lengths) - lengths)


class Best:
    """The highest-scoring documents of a query so far."""

    def __init__(self, top: int):
        self.top = top
        self.keys, self.scores = np.empty(0, np.int64), np.empty(0, np.int64)

    def least(self) -> int:
        """The score that a document needs."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, keys: np.ndarray, scores: np.ndarray) -> None:
        keys, scores = np.append(self.keys, keys[scores > 0]), np.append(self.scores, scores[scores > 0])
        order = np.lexsort((keys, -scores))[: self.top]
        self.keys, self.scores = keys[order], scores[order]


def search_batch(batch: Batch, query: Query, best: Best) -> None:
    """Add the documents of a batch that belong to the best."""
    reach = query.counts * batch.largest[query.terms]
    order = np.argsort(-reach, kind="stable")
    places, counts = query.terms[order], query.counts[order]
    rest = np.cumsum(reach[order][::-1])[::-1]
    wanted = np.zeros(batch.vocabulary, np.int64)
    wanted[query.terms] = query.counts
    met = np.zeros(len(batch.keys), bool)
    for i, term in enumerate(places):
        if rest[i] < best.least():
            break
        docs, block, summary = batch.blocks(int(term))
        bound = summary[:, places[i:]] @ counts[i:]
        docs = docs[(bound >= best.least())[block]]
        docs = docs[~met[docs]]
        if len(docs):
            met[docs] = True
            best.add(batch.keys[docs], batch.scores(docs, wanted))


def search_pass(held: DataFrame, corpus: Corpus, queries: list[Query], top: int) -> DataFrame:
    """The best documents of every query in each task."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(top) for _ in queries]
        for rows in batches:
            for start in range(0, rows.num_rows, BATCH_ROWS):
                batch = Batch(rows.slice(start, BATCH_ROWS), corpus)
                for query, found in zip(queries, best):
                    search_batch(batch, query, found)
        for query, found in zip(queries, best):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(found.keys), query.key)), pa.array(found.keys), pa.array(found.scores)], ["item_id", "doc_id", "score"]
            )

    return held.where("key is not null and size(term) > 0").select("key", "n", "term", "tf").mapInArrow(search, "item_id long, doc_id long, score long")


def rank_documents(
    docs: DataFrame, queries: DataFrame, top: int = TOP, key: str = "doc_id", text: str = "text", query_key: str = "item_id", query_text: str = "text"
) -> DataFrame:
    """The ``top`` documents of every query, out of all ``docs``.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``: the highest
    scores first, equal ones by the smaller ``doc_id``. Documents that share no
    term with a query, or only terms that every document has, score 0 and
    aren't returned; a query without terms has no rows. Documents without a key
    count in the statistics but aren't returned; those that repeat a key are
    ranked one by one. Equal queries are one; queries without a key are left
    out, and different ones under one key share its ``top`` places.

    Queries are answered in passes of a bounded number of terms.
    """
    found = None
    for vocabulary, wanted in query_passes(queries, query_key, query_text):
        held = stored(postings(docs, key, text, vocabulary), "postings")
        part = stored(search_pass(held, Corpus.measure(held, len(vocabulary)), wanted, top), "found")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = [F.desc("score"), "doc_id"]
    # Each task has found its own best, so a query's rows grow with the tasks: rank them in shares first.
    share = Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(64))).orderBy(*order)
    found = found.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
