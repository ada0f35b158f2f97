"""Tokeniser files and the per-worker cache of encoded words.

Vocabularies are small fixed files. The session's own process reads them and
the tasks receive their content, so executors need no copy of the files.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa

CHUNK_CHARS = 2_000_000
CACHED_WORDS = 400_000


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """Content of the vocabulary file ``name`` in ``folder``, by default the
    folder that the environment variable TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class WordCache:
    """Encoded words of one worker: word to packed little-endian ids.

    Most words of a corpus repeat, so each is encoded once and a text is the
    concatenation of its words' bytes. The cache starts afresh when it holds
    ``limit`` words, which bounds its memory and changes no result. ``fixed``
    are words, such as special tokens, that are never encoded by the rules.
    """

    def __init__(
        self, encode: Callable[[list[str]], list[bytes]], limit: int = CACHED_WORDS, fixed: dict[str, bytes] | None = None
    ):
        self.encode = encode
        self.limit = limit
        self.fixed = fixed or {}
        self.known = dict(self.fixed)

    def pack(self, texts: list[list[str]]) -> list[bytes]:
        """The packed ids of each text, given as its list of words."""
        words = set().union(*texts)
        new = words - self.known.keys()
        if new and len(self.known) + len(new) > self.limit:
            self.known = dict(self.fixed)
            new = words - self.fixed.keys()
        if new:
            ordered = list(new)
            self.known.update(zip(ordered, self.encode(ordered)))
        look = self.known.__getitem__
        return [b"".join(map(look, text)) for text in texts]


def chunks(batch: pa.RecordBatch, text: str, most: int = CHUNK_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of a batch with their texts, null read as empty, of about
    ``most`` characters each (a longer text is a slice of its own)."""
    texts = [t or "" for t in batch.column(text).to_pylist()]
    start = size = 0
    for i, t in enumerate(texts):
        if size and size + len(t) > most:
            yield batch.slice(start, i - start), texts[start:i]
            start, size = i, 0
        size += len(t)
    if start < len(texts):
        yield batch.slice(start), texts[start:]
