"""Packing documents into training sequences of a fixed number of tokens.

The plan works on how many pieces there are of each length, not on the
pieces: best fit, longest first, where all open sequences with equal room
are one entry. The number of entries depends on the sequence length alone,
so the plan is small for any corpus. Pieces then take the planned slots by
their rank among pieces of their length.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from citelens.llm.storage import stored
from citelens.llm.vocabulary import WordCache, chunks, read_vocabulary

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
ROWS_PER_RANKING = 200_000
SEAT = T.StructType().add("sequence_id", T.LongType()).add("offset", T.LongType())



def latin(kind: str) -> str:
    """The Latin-1 characters of a Unicode category, for a character class."""
    return re.escape("".join(c for c in map(chr, range(256)) if unicodedata.category(c).startswith(kind)))


# How this vocabulary splits lower-case Latin-1 text into words; white space is dropped.
SPACE = re.escape("".join(c for c in map(chr, range(256)) if c in "\t\n\v\f\r\x85" or unicodedata.category(c) == "Zs"))
WORDS = re.compile(
    f"'s|'t|'re|'ve|'m|'ll|'d|[{latin('L')}]+|[{latin('N')}]|[^{SPACE}{latin('L')}{latin('N')}]+"
)


class WordEncoder:
    """Ids of whole texts, each distinct word of Latin-1 texts encoded once.

    Words never merge with their neighbours in this vocabulary, and the last
    token of each word carries an end mark. So new words are encoded
    together, as one text, and the ids cut after each end mark. Texts with
    other characters, whose classes and lower case depend on the Unicode
    version, and texts with special tokens are encoded whole.
    """

    def __init__(self, content: bytes):
        self.tokenizer = Tokenizer.from_buffer(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocab = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(1 + max(vocab.values()), bool)
        self.ends_word[[i for t, i in vocab.items() if t.endswith("</w>")]] = True
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.cache = WordCache(self.encode_words)

    def encode_text(self, text: str) -> bytes:
        encoding = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]  # without offsets
        return np.array(encoding.ids, dtype="<u4").tobytes()

    def encode_words(self, words: list[str]) -> list[bytes]:
        packed = self.encode_text(" ".join(words))
        ends = (np.flatnonzero(self.ends_word[np.frombuffer(packed, "<u4")]) + 1) * 4
        if len(ends) != len(words):
            raise ValueError("the vocabulary must mark the last token of every word")
        at = [0, *ends.tolist()]
        return [packed[a:b] for a, b in zip(at, at[1:])]

    def split(self, text: str) -> list[str] | None:
        """The words of a text, or None if it must be encoded whole."""
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return None
        return None if any(s in text for s in self.special) else WORDS.findall(text.lower())

    def encode(self, texts: list[str]) -> list[bytes]:
        words = [self.split(t) for t in texts]
        packed = self.cache.pack([w or [] for w in words])
        return [self.encode_text(t) if w is None else p for t, w, p in zip(texts, words, packed)]


@lru_cache(maxsize=2)
def loaded(content: bytes) -> WordEncoder:
    return WordEncoder(content)


def document_pieces(
    docs: DataFrame,
    vocabulary: bytes,
    most: int = SEQUENCE_TOKENS,
    end: int = END_OF_DOCUMENT,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Every whole text as pieces of at most ``most`` tokens.

    A document is its ids followed by ``end``; only longer ones are cut, and
    the last piece may be shorter. Returns ``key``, ``piece`` (from 0),
    ``start`` (the document's tokens before the piece), ``length`` and
    ``ids`` (little-endian unsigned 32-bit integers). Null and empty texts
    give one piece that holds ``end`` alone; null and repeated keys stay.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, last, width = loaded(vocabulary), np.array([end], "<u4").tobytes(), 4 * most
        for batch in batches:
            for part, texts in chunks(batch, "text"):
                row, start, ids = [], [], []
                for i, packed in enumerate(encoder.encode(texts)):
                    packed += last
                    for at in range(0, len(packed), width):
                        row.append(i)
                        start.append(at // 4)
                        ids.append(packed[at : at + width])
                starts = np.array(start, dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("key").take(pa.array(row, pa.int32())),
                        pa.array((starts // most).astype(np.int32)),
                        pa.array(starts),
                        pa.array([len(x) // 4 for x in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    ["key", "piece", "start", "length", "ids"],
                )

    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, piece int, start long, length long, ids binary"
    return rows.mapInArrow(cut, schema).withColumnRenamed("key", key)


def plan_slots(counts: dict[int, int], room: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit over a histogram of lengths.

    Returns entries ``(length, first, count, each, sequence, offset)``: the
    pieces of that length ranked ``first`` to ``first + count - 1`` go,
    ``each`` to a sequence, into sequences from ``sequence`` on, the first of
    each at ``offset``. Open sequences with equal room left are kept as runs
    of sequence numbers, so an entry covers any number of pieces.
    """
    entries: list[tuple[int, int, int, int, int, int]] = []
    runs: dict[int, list[tuple[int, int]]] = {}  # room left: (first sequence, how many)
    rooms: list[int] = []  # the keys of runs, ascending
    opened = 0

    def put_back(left: int, first: int, many: int) -> None:
        if left and many:
            if left not in runs:
                runs[left] = []
                insort(rooms, left)
            runs[left].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, rest = 0, counts[length]
        while rest:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                left = rooms[at]
                first, many = runs[left].pop()
                if not runs[left]:
                    del runs[left], rooms[at]
            else:
                left, first = room, opened
                many = -(-rest // (room // length))
                opened += many
            each = left // length
            full = min(many, rest // each)
            if full:
                entries.append((length, rank, full * each, each, first, room - left))
                put_back(left - each * length, first, full)
                rank, rest = rank + full * each, rest - full * each
            if rest and full < many:
                entries.append((length, rank, rest, each, first + full, room - left))
                put_back(left - rest * length, first + full, 1)
                full, rest = full + 1, 0
            put_back(left, first + full, many - full)
    return entries


def pack(pieces: DataFrame, room: int = SEQUENCE_TOKENS, rows_per_ranking: int = ROWS_PER_RANKING) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1
    to ``room``; their other columns stay.

    ``pieces`` is read twice and must not change between: pass a stored
    table. Ranks come from counts per length and block, where blocks split
    frequent lengths into groups of about ``rows_per_ranking`` rows, so no
    task ranks all pieces of one length. The histogram has ``room`` rows at
    most and the plan a small multiple of that; only these reach the driver.
    """
    columns = pieces.columns
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    if any(not 1 <= (n or 0) <= room for n in counts):
        raise ValueError(f"pieces need a length from 1 to {room}")
    blocks = max(1, -(-max(counts.values(), default=0) // rows_per_ranking))
    placed = pieces.withColumn("_hash", F.xxhash64(*[F.col(f"`{c}`") for c in columns]))
    placed = placed.withColumn("_block", F.pmod("_hash", F.lit(blocks)))
    before = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        placed.groupBy("length", "_block").agg(F.count("*").alias("_rows"))
        .select("length", "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_base"))
    )
    within = F.row_number().over(Window.partitionBy("length", "_block").orderBy("_hash")) - 1
    ranked = placed.select("*", within.alias("_within")).join(bases, ["length", "_block"])
    ranked = ranked.select(*columns, (F.col("_base") + F.col("_within")).alias("_rank"))

    plan = np.array(plan_slots(counts, room), dtype=np.int64).reshape(-1, 6)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    firsts = {int(length): int(np.searchsorted(plan[:, 0], length)) for length in counts}
    lasts = {int(length): int(np.searchsorted(plan[:, 0], length, "right")) for length in counts}

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy(zero_copy_only=False)
            rank = batch.column("_rank").to_numpy(zero_copy_only=False)
            at = np.empty(len(rank), dtype=np.int64)
            for n in np.unique(length).tolist():
                rows, first, last = length == n, firsts[n], lasts[n]
                at[rows] = first + np.searchsorted(plan[first:last, 1], rank[rows], "right") - 1
            _, base, _, each, sequence, offset = plan[at].T if len(at) else np.empty((6, 0), np.int64)
            nth = rank - base
            kept = [batch.column(c) for c in columns]
            made = [pa.array(sequence + nth // each), pa.array(offset + nth % each * length)]
            yield pa.RecordBatch.from_arrays([*kept, *made], [*columns, "sequence_id", "offset"])

    return ranked.mapInArrow(seat, T.StructType(pieces.schema.fields + SEAT.fields))


def pack_documents(docs: DataFrame, vocabulary: bytes | None = None, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """Documents as packed pieces with their ids: :func:`document_pieces`,
    stored once, then :func:`pack`."""
    vocabulary = vocabulary or read_vocabulary("word_bpe_49k.json")
    return pack(stored(document_pieces(docs, vocabulary, room), "pieces"), room)


def packing_digests(docs: DataFrame, vocabulary: bytes | None = None, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """The packing with a checksum of each piece's ids in their place, for
    planning and auditing without storing the ids."""
    vocabulary = vocabulary or read_vocabulary("word_bpe_49k.json")
    pieces = document_pieces(docs, vocabulary, room).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(stored(pieces, "pieces"), room)
