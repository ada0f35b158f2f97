"""Quality rules on text: repetition, length and tokeniser fertility.

Fertility is how a public vocabulary with byte fallback copes with a text:
characters per token, the share of tokens that are single bytes, and the mean
entropy of the tokens in blocks of ``BLOCK``. Text that is not
prose of its language leaves the range in which the corpus' documents of that
language lie. The rejection band of each measure reaches ``width`` quartile
ranges beyond the quartiles over all documents of a language; measures of
short texts vary more, so deviations count by the root of the token number.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from citelens.llm.storage import stored
from citelens.llm.vocabulary import WordCache, chunks, read_vocabulary

WORD = re.compile(r"[^ \t-\r]+")
SYMBOLS = str.maketrans("", "", "#*$%&|<>")
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
BAND_WIDTH = 3.0
BLOCK = 64
LEAST_SPREAD = 0.01
FERTILITY = ("chars_per_token", "byte_share", "token_entropy")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens")


def repeated_words(words: list[str]) -> int:
    """Words inside windows of five words that occur twice or more."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64)
    windows = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + n]
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    repeated = np.zeros(n, bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += repeated
    edges[WINDOW:] -= repeated
    return int((np.cumsum(edges) > 0).sum())


def token_entropy(ids: np.ndarray) -> float | None:
    """Mean entropy (nats) over blocks of tokens, the last block ending with
    the text, so it doesn't depend on length; None for under one block."""
    n = len(ids)
    if n < BLOCK:
        return None
    tail = [ids[-BLOCK:]] if n % BLOCK else []
    blocks = np.sort(np.concatenate([ids[: n - n % BLOCK], *tail]).reshape(-1, BLOCK), axis=1)
    starts = np.ones(blocks.shape, bool)
    starts[:, 1:] = blocks[:, 1:] != blocks[:, :-1]
    runs = np.diff(np.append(np.flatnonzero(starts), blocks.size))
    return float(np.log(BLOCK) - (runs * np.log(runs)).sum() / blocks.size)


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(lines) - len(set(lines))


def measures(docs: DataFrame, vocabulary: bytes, key: str = "doc_id", text: str = "text", group: str = "lang") -> DataFrame:
    """``key``, ``group``, the counts and the fertility measures of every
    whole text; null and empty texts count 0 and have null measures."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"), F.col(group).alias("group"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = SentencePieceProcessor(model_proto=vocabulary)
        is_byte = np.array([pieces.is_byte(i) for i in range(pieces.get_piece_size())])
        encode = lambda words: [np.array(x, np.uint32).tobytes() for x in pieces.encode(words, num_threads=1)]
        cache = WordCache(encode)
        for batch in batches:
            for part, texts in chunks(batch, "text"):
                words = [WORD.findall(t) for t in texts]
                found = []
                for t, w, packed in zip(texts, words, cache.pack(words)):
                    ids = np.frombuffer(packed, np.uint32)
                    chars, n = sum(map(len, w)), len(ids)
                    counts = (len(w), chars, len(t) - len(t.translate(SYMBOLS)), repeated_lines(t), repeated_words(w), n)
                    if not n:
                        found.append((*counts, None, None, None))
                        continue
                    found.append((*counts, chars / n, float(is_byte[ids].mean()), token_entropy(ids)))
                columns = list(zip(*found))
                arrays = [pa.array(c, pa.int64()) for c in columns[:6]] + [pa.array(c, pa.float64()) for c in columns[6:]]
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), part.column("group"), *arrays], ["key", "group", *COUNTS, *FERTILITY]
                )

    kind, of = (rows.schema[c].dataType.simpleString() for c in ("key", "group"))
    schema = f"key {kind}, group {of}, " + ", ".join([f"{c} long" for c in COUNTS] + [f"{c} double" for c in FERTILITY])
    return rows.mapInArrow(measure, schema).withColumnsRenamed({"key": key, "group": group})


def base_failed() -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT)


def judged(measured: DataFrame, width: float = BAND_WIDTH, group: str = "lang") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to a stored table of measures.

    The bands of a group come from all its documents that pass the base
    rules; documents without a group form one of their own. ``kept`` is false
    for a document that fails the base rules or leaves a band; a measure that a
    short text doesn't have rejects nothing.
    """
    passed = measured.where(~base_failed())
    quartiles = passed.groupBy(group).agg(
        *[F.percentile_approx(m, [0.25, 0.5, 0.75], 10_000).alias(f"_{m}") for m in FERTILITY],
        F.percentile_approx("n_tokens", 0.5, 10_000).alias("_typical"),
    ).withColumnRenamed(group, "_group")
    rows = measured.join(quartiles, F.col(group).eqNullSafe(F.col("_group")), "left")
    inside = F.lit(True)
    for m in FERTILITY:
        low, mid, high = (F.col(f"_{m}")[i] for i in range(3))
        spread = F.greatest(high - low, F.abs(mid) * LEAST_SPREAD, F.lit(LEAST_SPREAD))
        short = F.sqrt(F.greatest(F.lit(1.0), F.col("_typical") / F.greatest(F.col("n_tokens"), F.lit(1))))
        within = F.col(m).between(low - width * spread * short, high + width * spread * short)
        inside = inside & F.coalesce(within, F.lit(True))
    return rows.select(
        *measured.columns,
        base_failed().alias("base_failed"),
        (~base_failed() & inside).alias("kept"),
    )


def quality_report(docs: DataFrame, vocabulary: bytes | None = None) -> DataFrame:
    """Counts, fertility and verdict of every document."""
    vocabulary = vocabulary or read_vocabulary("piece_bpe_32k.model")
    found = judged(stored(measures(docs, vocabulary), "quality"))
    first = ["doc_id", *COUNTS[:5], "base_failed", "kept"]
    return found.select(*first, "lang", "n_tokens", *FERTILITY)
