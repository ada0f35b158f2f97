"""Joining texts whose word n-grams overlap, by chosen paths.

Texts are compared as sets of five-word shingles. A run draws a hash function
over shingles and sends every set to the node of its smallest shingle, which
two sets share with a probability equal to their Jaccard similarity. A large
node is split again, twice over with functions of its own, and so are the large
ones among these. The sets of the nodes at the ends of these paths are compared
with each other. Runs repeat this until a pair of the wanted similarity is missed
with a probability under ``1 - recall``, also if all of its nodes are split.

A node that splitting would not make cheaper, because most of its sets are near
copies of each other, is compared as it is, in blocks: each pair of blocks is a
cell of its own.

Sets that are equal are one class from the start. Short sketches discard most
pairs, and whole shingle sets decide about the others. A pair counts in the
first run in which it meets. A cell returns one row for each linked set, with
its number of links and the leader of its group in the cell, so a large group
of near copies doesn't make a row for every pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count
from math import ceil, comb, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelens.llm.components import roots
from citelens.llm.storage import stored
from citelens.llm.vocabulary import WordCache, chunks

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.99999
HASHES = 32
BLOCK_ROWS = 1024
SHARED_COLUMNS = 2048
MIX = np.uint64(0x9E3779B97F4A7C15)
SPLITS = 2  # how often a large node at the start of a path, and then its parts, are split again
BRANCHES = 2  # functions that split one node
SPLITTERS = 22  # functions for splitting again, shared by all runs
SHARING = 1.2  # so many times more runs make up for that


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of hash values."""
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def drawn(n: int) -> np.ndarray:
    """Factors of ``n`` hash functions."""
    return np.random.default_rng(11).integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Shingler:
    """Shingle sets of texts: hashes of five consecutive lower-case words."""

    def __init__(self) -> None:
        self.cache = WordCache(lambda words: [x.tobytes() for x in pd.util.hash_array(np.array(words, dtype=object))])

    def sets(self, texts: list[str]) -> list[np.ndarray]:
        return [self.shingles(np.frombuffer(p, np.uint64)) for p in self.cache.pack([t.lower().split() for t in texts])]

    @staticmethod
    def shingles(words: np.ndarray) -> np.ndarray:
        """Sorted distinct hashes; a text of fewer words is one shingle."""
        size = min(SHINGLE_WORDS, len(words))
        n = len(words) - size + 1 if size else 0
        found = np.full(n, size, np.uint64)
        for i in range(size):
            found = found * MIX + words[i : i + n]
        return np.unique(mixed(found))


def signatures(docs: DataFrame, key: str, text: str, functions: int) -> DataFrame:
    """``key``, ``id`` (16 bytes that name the shingle set, null without
    words), and its smallest value under each of the ``functions``."""
    factors = drawn(functions)
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            for part, texts in chunks(batch, "text"):
                ids, least = [], []
                for found in shingler.sets(texts):
                    if not len(found):
                        ids.append(None)
                        least.append(None)
                        continue
                    name = np.array([mixed(found).sum(dtype=np.uint64), np.bitwise_xor.reduce(found * MIX) + np.uint64(len(found))])
                    ids.append(name.tobytes())
                    smallest = [(found[i : i + 10_000, None] * factors).min(axis=0) for i in range(0, len(found), 10_000)]
                    least.append(np.min(smallest, axis=0).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(ids, pa.binary()), pa.array(least, pa.binary())], ["key", "id", "least"]
                )

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(sign, f"key {kind}, id binary, least binary")


def meeting(similarity: float) -> float:
    """The chance that a pair meets in a run in which all its nodes are split."""
    met = similarity
    for _ in range(SPLITS):
        met = similarity * (1 - (1 - met) ** BRANCHES)
    return met


def search_runs(similarity: float, recall: float) -> int:
    """How many runs let a pair of that similarity meet."""
    return max(1, ceil(SHARING * log(1 - recall) / log(1 - meeting(similarity)))) if similarity < 1 else 1


def splitter(run, path, runs: int):
    """The function that leads to a node. The nodes of a run are numbered from
    its start, 0, and node ``n`` is split into ``2n + 1`` and ``2n + 2``. No two
    nodes of a run have the same function. Takes numbers or columns."""
    return runs + (run * 6 + path - 1) % SPLITTERS


def path_functions(run: int, path: int, runs: int) -> list[int]:
    """The functions that two sets must agree in to meet in a node."""
    found = []
    while path:
        found.append(splitter(run, path, runs))
        path = (path - 1) // BRANCHES
    return [run, *found]


def least_agreement(similarity: float, recall: float) -> int:
    """How many sketch places a pair must agree in to be compared. Runs and
    sketches together miss a pair of that similarity with a probability of at
    most ``1 - recall``."""
    missed, places = (1 - meeting(similarity)) ** search_runs(similarity, recall), 0
    while places < HASHES:
        missed += comb(HASHES, places) * similarity**places * (1 - similarity) ** (HASHES - places)
        if missed > 1 - recall:
            break
        places += 1
    return places


def path_ends(sets: DataFrame, runs: int) -> DataFrame:
    """``id, run, path, node`` for every set and every node that is compared.

    A node of more than ``BLOCK_ROWS`` sets is split again if its parts have at
    most half as many pairs to compare as the node itself.
    """
    start = F.array(*[F.xxhash64(F.lit(r), F.substring("least", r * 8 + 1, 8)) for r in range(runs)])
    level = sets.select("id", F.posexplode(start).alias("run", "node")).withColumn("path", F.lit(0))
    ends = []
    for depth in count():
        sizes = level.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")
        level = stored(level.join(sizes, "node"), "nodes")
        large = level.where(F.col("n") > BLOCK_ROWS)
        if depth == SPLITS or large.isEmpty():
            return reduce(DataFrame.unionByName, [*ends, level.drop("n")])
        path = F.explode(F.array(*[F.col("path") * BRANCHES + i + 1 for i in range(BRANCHES)]))
        parts = large.join(sets.select("id", "least"), "id").select("id", "run", "n", F.col("node").alias("above"), "least", path.alias("path"))
        value = F.substr("least", splitter(F.col("run"), F.col("path"), runs) * 8 + 1, F.lit(8))
        parts = stored(parts.select("id", "run", "n", "above", "path", F.xxhash64("above", "path", value).alias("node")), "parts")
        pairs = parts.groupBy("above", "n", "node").agg(F.count("*").cast("double").alias("size"))
        pairs = pairs.groupBy("above", "n").agg(F.sum(F.col("size") * F.col("size")).alias("pairs"))
        split = stored(pairs.where(F.col("pairs") * 2 <= F.col("n").cast("double") * F.col("n")).select("above"), "split")
        ends.append(level.join(split, F.col("node") == F.col("above"), "left_anti").drop("n"))
        level = parts.join(split, "above").select("id", "run", "path", "node")


def cells(sets: DataFrame, runs: int) -> DataFrame:
    """The sets of every cell: ``cell``, ``own`` (whether it compares a block
    with itself), ``block``, ``run``, ``path``, ``id``, ``met`` (the values that
    choose the nodes), ``ends`` (for each run, a bit for every node in which the
    set is compared) and ``sketch``."""
    # One byte of each smallest value is enough to compare two sets roughly.
    sketch = F.concat(*[F.substring("least", i * 8 + 5, 1) for i in range(HASHES)])
    met = F.concat(*[F.substring("least", i * 8 + 1, 4) for i in range(runs + SPLITTERS)])
    rows = stored(path_ends(sets, runs), "path-ends")
    bits = [F.coalesce(F.bit_or(F.when(F.col("run") == r, F.call_function("shiftleft", F.lit(1), "path"))), F.lit(0)) for r in range(runs)]
    ends = rows.groupBy("id").agg(F.array(*bits).alias("ends"))
    nodes = rows.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    dealt = rows.join(nodes, "node").withColumns({"blocks": blocks, "block": F.pmod(F.xxhash64("id", "node"), blocks).cast("int")})
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select(
        F.xxhash64("node", F.least("block", "other"), F.greatest("block", "other")).alias("cell"),
        (F.col("block") == F.col("other")).alias("own"), "block", "run", "path", "id",
    )
    return dealt.join(sets.select("id", met.alias("met"), sketch.alias("sketch")).join(ends, "id"), "id")


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by ``cell``, in batches that end where a cell ends."""
    joined = lambda parts: pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
    rest = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cell = batch.column("cell").to_numpy()
        begin = int(np.searchsorted(cell, cell[-1]))
        if rest and (begin or rest[-1].column("cell")[0].as_py() != cell[0]):
            yield joined([*rest, batch.slice(0, begin)] if begin else rest)
            rest = []
        elif begin:
            yield batch.slice(0, begin)
        rest.append(batch.slice(begin))
    if rest:
        yield joined(rest)


def met_before(batch: pa.RecordBatch) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Tells which pairs of rows meet in an earlier node too."""
    run, path = batch.column("run").to_numpy(), batch.column("path").to_numpy()
    met = np.frombuffer(b"".join(batch.column("met").to_pylist()), np.uint32).reshape(len(run), -1)
    ends = batch.column("ends").flatten().to_numpy().reshape(len(run), -1)
    runs = ends.shape[1]
    used = np.bitwise_or.reduce(ends, axis=0)
    nodes = [(r, p, path_functions(r, p, runs)) for r in range(runs) for p in range(int(used[r]).bit_length()) if used[r] >> p & 1]

    def before(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        agree, found = (met[a] == met[b]).T, np.zeros(len(a), bool)
        for r, p, functions in nodes:
            together = agree[functions].all(axis=0) & ((r < run[a]) | ((r == run[a]) & (p < path[a])))
            found |= together & (ends[a, r] >> p & 1).astype(bool)
        return found

    return before


def sketched_pairs(batch: pa.RecordBatch, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs of all cells that meet for the first time and
    whose sketches agree in at least ``least`` places."""
    cell, block = batch.column("cell").to_numpy(), batch.column("block").to_numpy()
    own = batch.column("own").to_numpy(zero_copy_only=False)
    sketch = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(-1, HASHES)
    before = met_before(batch)
    found, at, ahead = [np.empty((2, 0), np.int64)], np.arange(len(cell)), 0
    while len(at):
        ahead += 1
        at = at[at + ahead < len(cell)]
        at = at[cell[at] == cell[at + ahead]]
        a = at[own[at] | (block[at] != block[at + ahead])]
        a = a[np.count_nonzero(sketch[a] == sketch[a + ahead], axis=1) >= least]
        a = a[~before(a, a + ahead)] if len(a) else a
        found.append(np.stack([a, a + ahead]))
    a, b = np.concatenate(found, axis=1)
    return a, b


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets share, as a matrix."""
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    several = count > 1
    row, column = row[several[column]], (np.cumsum(several) - 1)[column[several[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(several.sum()), SHARED_COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + SHARED_COLUMNS]))
        held = np.zeros((len(sets), min(SHARED_COLUMNS, int(several.sum()) - start)), np.float32)
        held[row[part], column[part] - start] = 1
        shared += held @ held.T
    return shared


def leaders(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first row of each row's group, where pairs ``a, b`` link rows."""
    linked = np.zeros((n, n), bool)
    linked[a, b] = linked[b, a] = True
    leader = np.full(n, -1)
    for first in range(n):
        reached = [first] if leader[first] < 0 else []
        leader[reached] = first
        for x in reached:
            new = np.flatnonzero(linked[x] & (leader < 0))
            leader[new] = first
            reached.extend(new.tolist())
    return leader


def linked_sets(sets: DataFrame, docs: DataFrame, key: str, text: str, similarity: float, recall: float) -> DataFrame:
    """``id, leader, links``: for every cell in which a set has links, their
    number and the leader of its group there."""
    least = least_agreement(similarity, recall)
    met = cells(sets, search_runs(similarity, recall))

    def promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_cells(batches):
            keep = np.zeros(batch.num_rows, bool)
            keep[np.concatenate(sketched_pairs(batch, least))] = True
            yield batch.filter(pa.array(keep))

    close = stored(met.repartition("cell").sortWithinPartitions("cell").mapInArrow(promising, met.schema), "close-sets")
    asked = close.select("id").distinct().join(sets.select("id", "key"), "id")
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).join(asked, "key").select("id", "text")

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            for part, found in chunks(batch, "text"):
                packed = [np.unique((s >> np.uint64(32)).astype(np.uint32)).tobytes() for s in shingler.sets(found)]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(packed, pa.binary())], ["id", "shingles"])

    shingles = stored(texts.mapInArrow(shingle, "id binary, shingles binary"), "shingles")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_cells(batches):
            cell, ids = batch.column("cell").to_numpy(), batch.column("id")
            a, b = sketched_pairs(batch, least)
            order = np.argsort(a, kind="stable")
            a, b = a[order], b[order]
            starts = np.append(np.flatnonzero(np.append(True, cell[1:] != cell[:-1])), len(cell))
            for start, end in zip(starts, starts[1:]):
                part = slice(*np.searchsorted(a, [start, end]))
                x, y = a[part] - start, b[part] - start
                sets = [np.frombuffer(s.as_buffer(), np.uint32) for s in batch.column("shingles").slice(start, end - start)]
                size, shared = np.array([len(s) for s in sets]), shared_shingles(sets)[x, y]
                alike = shared >= similarity * (size[x] + size[y] - shared) - 1e-9
                x, y = x[alike], y[alike]
                links = np.bincount(np.concatenate([x, y]), minlength=len(sets))
                own, leader = np.flatnonzero(links), leaders(len(sets), x, y)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(own + start)), ids.take(pa.array(leader[own] + start)), pa.array(links[own], pa.int64())],
                    ["id", "leader", "links"],
                )

    compared = close.join(shingles, "id").repartition("cell").sortWithinPartitions("cell")
    return compared.mapInArrow(link, "id binary, leader binary, links long")


def components(linked: DataFrame, firsts: DataFrame) -> DataFrame:
    """``id, class, links`` of every linked id: the smallest document key
    that links lead to, and the number of its links."""
    led = linked.where("id != leader").select("id", "leader").distinct()
    led = led.join(firsts.select("id", F.col("key").alias("a")), "id")
    led = led.join(firsts.select(F.col("id").alias("leader"), F.col("key").alias("b")), "leader").select("a", "b")
    known = linked.groupBy("id").agg(F.sum("links").alias("links")).join(firsts, "id")
    found = roots(led).select(F.col("id").alias("key"), "root")
    return known.join(found, "key", "left").select("id", "links", F.coalesce("root", "key").alias("class"))


def near_duplicate_classes(
    docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY, recall: float = RECALL
) -> DataFrame:
    """The class of every document among its near duplicates.

    Returns ``key``, ``class_id``, the smallest key of the class, and
    ``n_links``, the number of different texts that its text was found alike
    with. Documents with equal
    shingles are in one class without a link. Texts that are null, empty or
    blank, and documents without a key, are alone, with their own key as
    class. Rows that repeat a key are judged by their own text.
    """
    functions = max(HASHES, search_runs(similarity, recall) + SPLITTERS)
    signed = stored(signatures(docs, key, text, functions), "signatures")
    usable = signed.where("id is not null and key is not null")
    sets = stored(usable.groupBy("id").agg(F.min("key").alias("key"), F.first("least").alias("least")), "sets")
    firsts = sets.select("id", "key")
    found = components(stored(linked_sets(sets, docs, key, text, similarity, recall), "linked"), firsts)
    classes = stored(
        firsts.join(found, "id", "left").select("id", F.coalesce("class", "key").alias("class"), F.coalesce("links", F.lit(0)).alias("links")), "classes"
    )
    return signed.drop("least").join(classes, "id", "left").select(
        F.col("key").alias(key),
        F.when(F.col("key").isNotNull(), F.coalesce("class", "key")).alias("class_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
    )
