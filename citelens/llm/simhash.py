"""Near duplicates by SimHash fingerprints.

A fingerprint has 64 bits; each is the majority over the hashes of a text's
four-word shingles, so texts that share most shingles differ in few bits.

Fingerprints are cut into blocks of bits. If two differ in at most ``d`` bits,
the differing bits lie in at most ``d`` blocks, and the two agree in all others
(pigeonhole). So every choice of all blocks but ``d`` is a key, fingerprints
are joined on equal keys, and whole fingerprints decide. No close pair is lost.
Larger tables are cut into more blocks, which makes keys longer and keeps the
fingerprints under one key few.

Equal fingerprints are one from the start. Those under a frequent key are dealt
into pieces, and each two pieces meet in a cell of their own. A cell returns a
link from each fingerprint to the first of its group there, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from citelens.llm.components import roots
from citelens.llm.near_duplicates import whole_cells
from citelens.llm.storage import stored

BITS = 64
DISTANCE = 4
SHINGLE_WORDS = 4
SEED = 42
KEY_ROWS = 64  # fingerprints under one key, were they spread evenly
PIECE_ROWS = 16_384
COUNTED = 65_536


def fingerprint(text: bytes) -> int:
    """The fingerprint of a UTF-8 text, as a signed number. Only A-Z are
    lower-cased; words end at ASCII white space. A text with fewer words than
    a shingle is one shingle, and one without words has fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts, ends = np.append(0, ends[:-1]), ends - 1
    last = min(SHINGLE_WORDS, len(words)) - 1
    places = zip(starts[: len(words) - last].tolist(), ends[last:].tolist())
    hashes = np.fromiter((xxh64_intdigest(line[a:b], SEED) for a, b in places), np.uint64, len(words) - last)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), COUNTED):
        part = hashes[i : i + COUNTED].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key`` and ``mark``, the fingerprint, of every row."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").cast("binary").alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(t.as_py() or b"") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(marks, pa.int64())], ["key", "mark"])

    return rows.mapInArrow(sign, f"key {rows.schema['key'].dataType.simpleString()}, mark long")


def block_keys(mark: Column, rows: int, distance: int) -> Column:
    """The keys of a fingerprint in a table of ``rows`` of them: its bits under
    every choice of all blocks but ``distance``."""
    blocks = distance + 1
    while blocks < BITS and 2 ** (BITS * (blocks - distance) // blocks) * KEY_ROWS < rows:
        blocks += 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum(1 << bit for bit in range(a, b)) for a, b in zip(edges, edges[1:])]
    keys = []
    for choice in combinations(masks, blocks - distance):
        mask = int(np.uint64(sum(choice)).astype(np.int64))
        keys.append(F.xxhash64(F.lit(mask), mark.bitwiseAND(F.lit(mask))))
    return F.array(*keys)


def groups(marks: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint the row of the first one in its group, where
    groups are linked by at most ``distance`` differing bits."""
    first, left = np.arange(len(marks)), np.arange(len(marks))
    while len(left):
        reached, start, left = [left[0]], left[0], left[1:]
        while reached and len(left):
            near = np.bitwise_count(marks[left] ^ marks[reached.pop()]) <= distance
            if near.any():
                first[left[near]] = start
                reached.extend(left[near])
                left = left[~near]
    return first


def close_marks(marks: DataFrame, distance: int, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Links ``a, b`` that connect all different fingerprints of ``marks``
    within ``distance`` bits."""
    keyed = marks.select("mark", F.explode(block_keys(F.col("mark"), marks.count(), distance)).alias("shared"))
    pieces = F.ceil(F.count("*") / piece_rows).cast("int")
    sizes = keyed.groupBy("shared").agg(F.count("*").alias("n"), pieces.alias("pieces")).where("n > 1").drop("n")
    dealt = keyed.join(sizes, "shared").withColumn("piece", F.pmod(F.xxhash64("mark"), "pieces").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    cells = dealt.select(F.xxhash64("shared", F.least("piece", "other"), F.greatest("piece", "other")).alias("cell"), "mark")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_cells(batches):
            cell, mark = batch.column("cell").to_numpy(), batch.column("mark").to_numpy()
            edges = np.append(np.flatnonzero(np.append(True, cell[1:] != cell[:-1])), len(cell))
            bits = mark.view(np.uint64)  # counting bits of signed numbers would drop the sign
            led = np.concatenate([a + groups(bits[a:b], distance) for a, b in zip(edges, edges[1:])])
            own = np.flatnonzero(led != np.arange(len(led)))
            yield pa.RecordBatch.from_arrays([pa.array(mark[own]), pa.array(mark[led[own]])], ["a", "b"])

    return cells.repartition("cell").sortWithinPartitions("cell", "mark").mapInArrow(link, "a long, b long")


def simhash_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", distance: int = DISTANCE) -> DataFrame:
    """The fingerprint of every document and its class of near duplicates.

    Returns ``key``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest key that links of at most ``distance``
    differing bits lead to. Texts that are null or have no words share
    fingerprint 0, which is linked like any other. Rows that repeat a key are
    judged by their own text. A row without a key has its class's smallest key,
    null if no row of the class has one.
    """
    signed = stored(fingerprints(docs, key, text), "fingerprints")
    marks = stored(signed.groupBy("mark").agg(F.min("key").alias("key")), "marks")
    rooted = roots(close_marks(marks.select("mark"), distance)).withColumnRenamed("id", "mark")
    rooted = marks.join(rooted, "mark", "left").withColumn("root", F.coalesce("root", "mark"))
    least = rooted.groupBy("root").agg(F.min("key").alias("component"))
    classes = stored(rooted.join(least, "root").select("mark", "component"), "classes")
    return signed.join(classes, "mark").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id")
    )
