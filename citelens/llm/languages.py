"""Language identification: known words first, shorter n-grams for the rest.

A word that the model knows scores by its log frequency in each language. A
word it doesn't know scores by its longest character n-grams that are known,
from ``LONGEST`` characters down to one, with word borders as characters. The
language with the highest sum over all words of a text wins.

The model is fitted on a bounded sample of labelled documents, about
``documents_per_language`` of each language, chosen by a hash of their id.
So it has a bounded size and its word and n-gram tables travel with the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelens.llm.sampling import hash_bound
from citelens.llm.vocabulary import chunks

UNDETERMINED = "und"
DOCUMENTS_PER_LANGUAGE = 2000
LONGEST = 4
WORDS = regex.compile(r"\p{L}+")
CACHED_WORDS = 400_000


def held_out(key: str = "doc_id") -> Column:
    """Whether a document is kept from training: a third, by its id's CRC-32."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


class LanguageModel:
    """Log frequencies per language of words and of character n-grams."""

    def __init__(self, languages: list[str], words: dict[str, np.ndarray], grams: dict[str, np.ndarray]):
        self.languages = languages
        self.words = self._logs(words)
        self.grams = {}
        for n in range(1, LONGEST + 1):
            self.grams |= self._logs({g: c for g, c in grams.items() if len(g) == n})

    @staticmethod
    def _logs(counts: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        """Log frequencies with half a count added to each cell, so that an
        entry unseen in one language costs there what its rarity allows."""
        if not counts:
            return {}
        table = np.array(list(counts.values())) + 0.5
        return dict(zip(counts, np.log(table / table.sum(axis=0))))

    def score(self, word: str) -> np.ndarray:
        known = self.words.get(word)
        if known is not None:
            return known
        padded = f" {word} "
        for n in range(min(LONGEST, len(padded)), 0, -1):
            found = [s for i in range(len(padded) - n + 1) if (s := self.grams.get(padded[i : i + n])) is not None]
            if found:
                return np.mean(found, axis=0)
        return np.zeros(len(self.languages))


class Scorer:
    """Scores texts, each distinct word once while the cache lasts."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.table = np.empty((0, len(self.model.languages)))

    def totals(self, texts: list[str]) -> list[np.ndarray | None]:
        split = [WORDS.findall(t.lower()) for t in texts]
        words = set().union(*split)
        new = words - self.rows.keys()
        if new and len(new) + len(self.rows) > CACHED_WORDS:
            self._forget()
            new = words
        if new:
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            self.table = np.concatenate([self.table, [self.model.score(w) for w in new]])
        look = self.rows.__getitem__
        return [self.table[list(map(look, t))].sum(axis=0) if t else None for t in split]


def fit(
    labelled: DataFrame,
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
) -> LanguageModel:
    """A model from documents with a language; rows without one, without a
    key or without text teach nothing. Whole texts are counted."""
    rows = labelled.select(
        F.xxhash64(F.col(key).cast("string")).alias("hash"), F.col(text).alias("text"), F.col(language).alias("lang")
    ).where(F.col(key).isNotNull() & F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {}, {})
    bounds = [(F.lit(n), F.lit(hash_bound(documents_per_language, sizes[n])).cast("long")) for n in languages]
    chosen = rows.where(F.col("hash") <= F.create_map(*[x for pair in bounds for x in pair])[F.col("lang")])
    words = (
        chosen.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0)).alias("word"))
        .groupBy("lang", "word").agg(F.count("*").alias("n"))
    )
    padded = F.concat(F.lit(" "), F.col("word"), F.lit(" "))

    def pieces(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.length(padded))
        return F.filter(F.transform(starts, lambda i: F.substring(padded, i, F.lit(size))), lambda g: F.length(g) == size)

    grams = (
        words.select("lang", "n", F.explode(F.concat(*[pieces(n) for n in range(1, LONGEST + 1)])).alias("gram"))
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    at = {n: i for i, n in enumerate(languages)}

    def table(counted: DataFrame) -> dict[str, np.ndarray]:
        found: dict[str, np.ndarray] = {}
        for lang, item, n in counted.where(F.col("n") > 1).toLocalIterator():
            found.setdefault(item, np.zeros(len(languages)))[at[lang]] = n
        return found

    return LanguageModel(languages, table(words), table(grams.select("lang", "gram", "n")))


def identify(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` of every whole text.

    ``score`` is the winner's share of the likelihood, from 0 to 1. A text
    that is null, empty or without a letter, or any text when the model knows
    no language, is ``und`` with score 0. Ties go to the first language in
    alphabetical order. Repeated rows are scored alike.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            for part, texts in chunks(batch, "text"):
                names, scores = [], []
                for total in scorer.totals(texts):
                    if total is None or not len(total):
                        names.append(UNDETERMINED)
                        scores.append(0.0)
                    else:
                        best = int(total.argmax())
                        names.append(model.languages[best])
                        scores.append(float(1 / np.exp(total - total[best]).sum()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                    ["key", "lang_pred", "score"],
                )

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(predict, f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key)


def identify_held_out(docs: DataFrame) -> DataFrame:
    """Fit on two thirds of the documents and identify all of them, marking
    the third that the model has not seen."""
    model = fit(docs.where(~held_out() & F.col("doc_id").isNotNull()))
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
