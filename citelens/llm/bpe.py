"""Byte-level BPE: speculate with longest matches, verify, merge the rest.

A word is first cut greedily into the longest vocabulary entries. Such a cut
is the BPE encoding exactly when every two neighbouring tokens are
compatible, that is when merging their joint bytes by the rules would bring
them back. Compatibility depends on the two tokens alone, so it is decided
for all new pairs of a batch with array operations and remembered. Only words
with an incompatible pair go through the merge rules step by step.

Two tokens are incompatible when some merge across their border would run
first. On the left side of the border stand, in turn, the last byte of the
left token and the ever larger parts that end it, on the right side
likewise; each part stands there until the merge that absorbs it. A merge of
two such parts crosses the border if its rank comes before the left part is
absorbed and not after the right one is (of equal merges the leftmost runs
first).
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelens.llm.vocabulary import WordCache, chunks, read_vocabulary

# How this vocabulary splits text into words before merging.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
NEVER = np.iinfo(np.int64).max


def byte_characters() -> dict[str, int]:
    """The printable characters that stand for bytes in vocabulary files:
    visible Latin-1 characters for themselves, the others counted from 256."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """Encoder and decoder for one vocabulary file (JSON)."""

    def __init__(self, content: bytes):
        file = json.loads(content)
        vocab, merges = file["model"]["vocab"], file["model"]["merges"]
        to_byte = byte_characters()
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        size = 1 + max([*vocab.values(), *self.special.values()])
        self.bytes = [b""] * size
        for token, i in vocab.items():
            self.bytes[i] = bytes(to_byte[c] for c in token)
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        self.single = {self.bytes[i][0]: i for i in vocab.values() if len(self.bytes[i]) == 1}
        self.rank: dict[tuple[int, int], tuple[int, int]] = {}
        left, right = np.full(size, -1), np.full(size, -1)
        made = np.full(size, -1)
        for r, merge in enumerate(merges):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            pair, whole = (vocab[a], vocab[b]), vocab[a + b]
            self.rank[pair] = (r, whole)
            if made[whole] < 0:
                left[whole], right[whole], made[whole] = *pair, r
        keys = np.array([a * size + b for a, b in self.rank], dtype=np.int64)
        order = np.argsort(keys)
        self.size, self.pair_keys = size, keys[order]
        self.pair_ranks = np.array([r for r, _ in self.rank.values()], dtype=np.int64)[order]
        self.ends = self._border_parts(right, made)
        self.starts = self._border_parts(left, made)
        whole = np.flatnonzero(made >= 0)
        broken = self._crossed(left[whole], right[whole], made[whole])
        usable = set(self.single.values()) | set(whole[~broken].tolist())
        self.ids = {self.bytes[i]: i for i in usable}
        self.longest: dict[bytes, int] = {}
        for token in self.ids:
            self.longest[token[:2]] = max(len(token), self.longest.get(token[:2], 1))
        self.seen_keys, self.seen_bad = np.empty(0, np.int64), np.empty(0, bool)
        special = {token: np.array([i], dtype="<u4").tobytes() for token, i in self.special.items()}
        self.cache = WordCache(self.encode_words, fixed=special)

    @staticmethod
    def _border_parts(child: np.ndarray, made: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per depth: the part of each token at its border, and the rank of
        the merge that absorbs it (the token itself is never absorbed)."""
        part, leaves = np.arange(len(child)), np.full(len(child), NEVER)
        found = []
        while (part >= 0).any():
            found.append((part, leaves))
            leaves = np.where(part >= 0, made[part], -1)
            part = np.where(part >= 0, child[part], -1)
        return found

    def _crossed(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether a merge of rank under ``before`` crosses the border of
        tokens ``a`` and ``b``, element by element."""
        crossed = np.zeros(len(a), bool)
        before = np.broadcast_to(before, len(a))
        for ends, left_until in self.ends:
            rows = np.flatnonzero((ends[a] >= 0) & ~crossed)
            if not len(rows):
                break
            for starts, right_until in self.starts:
                rows = rows[(starts[b[rows]] >= 0) & ~crossed[rows]]
                if not len(rows):
                    break
                x, y = a[rows], b[rows]
                keys = ends[x] * self.size + starts[y]
                at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
                rank = np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)
                crossed[rows] = (rank < left_until[x]) & (rank <= right_until[y]) & (rank < before[rows])
        return crossed

    def incompatible(self, pairs: np.ndarray) -> np.ndarray:
        """Whether each pair (as ``left * size + right``) can't stand side by side."""
        new = np.setdiff1d(pairs, self.seen_keys)
        if len(new):
            keys = np.concatenate([self.seen_keys, new])
            bad = np.concatenate([self.seen_bad, self._crossed(new // self.size, new % self.size)])
            order = np.argsort(keys)
            self.seen_keys, self.seen_bad = keys[order], bad[order]
        return self.seen_bad[np.searchsorted(self.seen_keys, pairs)]

    def propose(self, word: bytes) -> list[int]:
        """Greedy longest matches from the left."""
        ids, longest, found, at, n = self.ids, self.longest, [], 0, len(word)
        while at < n:
            end = min(n, at + longest.get(word[at : at + 2], 1))
            while (token := ids.get(word[at:end])) is None:
                end -= 1
            found.append(token)
            at = end
        return found

    def merge(self, word: bytes) -> list[int]:
        """The merge rules, lowest rank first and leftmost among equals, over
        a linked list with a heap of candidate pairs."""
        ids = [self.single[b] for b in word]
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        rank = self.rank
        heap = [(*rank[p], i, *p) for i, p in enumerate(zip(ids, ids[1:])) if p in rank]
        heap = [(r, i, a, b, whole) for r, whole, i, a, b in heap]
        heapq.heapify(heap)
        while heap:
            _, i, a, b, whole = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = whole, -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            for k, pair in ((before[i], (ids[before[i]], whole)), (i, (whole, ids[after[i]] if after[i] < n else -1))):
                if k >= 0 and pair in rank:
                    r, made = rank[pair]
                    heapq.heappush(heap, (r, k, *pair, made))
        return [i for i in ids if i >= 0]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Packed ids of each word: proposals, one check of all their pairs,
        and the merge rules for the words that fail it."""
        raw = [w.encode() for w in words]
        found = [self.propose(w) for w in raw]
        flat = np.array([i for ids in found for i in ids], dtype=np.int64)
        word = np.repeat(np.arange(len(found)), [len(ids) for ids in found])
        inside = np.flatnonzero(word[1:] == word[:-1])
        bad = self.incompatible(flat[inside] * self.size + flat[inside + 1])
        for i in np.unique(word[inside[bad]]).tolist():
            found[i] = self.merge(raw[i])
        return [np.array(ids, dtype="<u4").tobytes() for ids in found]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of whole texts; special tokens in a text keep their id."""
        return self.cache.pack([self.split(t) for t in texts])

    def split(self, text: str) -> list[str]:
        found = [s for s in self.special if s in text]
        if not found:
            return WORDS.findall(text)
        border = "|".join(map(regex.escape, sorted(found, key=len, reverse=True)))
        parts = regex.split(f"({border})", text)
        return [w for k, part in enumerate(parts) for w in ([part] if k % 2 else WORDS.findall(part))]

    def decode(self, packed: bytes) -> str:
        look = self.bytes.__getitem__
        return b"".join(map(look, np.frombuffer(packed, dtype="<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def loaded(content: bytes) -> ByteBpe:
    """One encoder per worker and vocabulary."""
    return ByteBpe(content)


def encode_documents(docs: DataFrame, vocabulary: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text.

    Returns one row per input row: ``key`` as it was and ``ids``, the ids as
    consecutive little-endian unsigned 32-bit integers. Null and empty texts
    have no ids; null and repeated keys stay as they are. Rows are encoded
    where they are read, without a shuffle.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(vocabulary)
        for batch in batches:
            for part, texts in chunks(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(bpe.encode(texts), pa.binary())], ["key", "ids"]
                )

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(encode, f"key {kind}, ids binary").withColumnRenamed("key", key)


def decode_documents(encoded: DataFrame, vocabulary: bytes, key: str = "doc_id") -> DataFrame:
    """``key``, ``ids`` and ``text``, the text that the ids stand for; null
    ids give an empty text, bytes that aren't UTF-8 a replacement character."""
    rows = encoded.select(F.col(key).alias("key"), "ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(vocabulary)
        for batch in batches:
            texts = [bpe.decode(x or b"") for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("ids"), pa.array(texts, pa.string())], ["key", "ids", "text"]
            )

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(decode, f"key {kind}, ids binary, text string").withColumnRenamed("key", key)


def encoding_digests(docs: DataFrame, vocabulary: bytes | None = None) -> DataFrame:
    """Per document the number of its tokens and digests of its ids and of
    the text they decode to, for comparing encoders without moving ids."""
    vocabulary = vocabulary or read_vocabulary("byte_bpe_50k.json")
    decoded = decode_documents(encode_documents(docs, vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
