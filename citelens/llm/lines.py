"""Removing lines that repeat, exactly or nearly, across a corpus.

Exact repeats go by hash. Near repeats may differ in more characters the longer
they are: the shorter line of two sets the number of edits. To find them, a line
is cut into one segment more than the edits allowed, so two lines within that
distance share at least one whole segment. Lines of a class of lengths have
equally long segments. The first ones are counted from the start of a line and
the others from its end: of two near lines, some segment is whole and has no
more edits before it (or behind it, if counted from the end) than segments. So
it lies aside by no more than that number, and a line looks up few substrings
for all lengths of a class. It looks to one side only: if its segment lies on the
other side, the other line finds what both have of it.

Every different line is indexed once, by the length class, number and content of
its segments, and looks up its own substrings there. Lines that meet, with
letter counts that the edits allow, are compared by their edit distance: first
with the earliest line of each place only, which settles most lines of a large
group of near copies, and those left over with all earlier lines that they meet.

Where many lines meet, those left over are copies of one line with different
changes. There a line is only compared with lines changed in the same parts of
the earliest one: were a part changed here and whole there, undoing the change
would already take some of the edits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citelens.llm.storage import stored_without_shuffles

CHARS_PER_EDIT = 24
MAX_EDITS = 6  # a changed word
MIN_CHARS = 24
CROWD = 64  # lines in one place, from which on their changes are looked at
PART_CHARS = 16
MAX_PARTS = 48
LETTERS = "etaoinshrdlu"  # frequent ones, for a first comparison of two lines


def length_class(size: Column) -> Column:
    return F.floor(size / CHARS_PER_EDIT).cast("int")


def allowed_edits(length: Column, edits: int | None) -> Column:
    """``edits``, or by default one for every ``CHARS_PER_EDIT`` characters of
    a line, from one to ``MAX_EDITS``; ``length`` is the line's length class."""
    return F.lit(edits) if edits is not None else F.least(F.lit(MAX_EDITS), F.greatest(F.lit(1), length))


def segments(edits: int) -> Column:
    """The segments of a line: the ``segment``, whether it is counted from the
    end, and the segments before it (``steps``), which is also the number of
    characters that it may lie aside, to either side."""
    from_start = edits // 2 + 1
    sides = [(i, False, i) for i in range(from_start)] + [(from_start + i, True, i) for i in range(edits + 1 - from_start)]
    names = ("segment", "from_end", "steps")
    return F.array(*[F.struct(*[F.lit(value).alias(name) for name, value in zip(names, side)]) for side in sides])


def places(sized: DataFrame, edits: int | None, min_chars: int) -> DataFrame:
    """Where lines can meet near ones: ``place`` (a hash of length class,
    segment number and content), ``id`` and ``mark``: twice the edits allowed
    there, plus one unless it is a segment of the line itself. Takes ``id, line,
    size``."""
    most = MAX_EDITS if edits is None else edits
    size, own = F.col("size"), length_class(F.col("size"))
    # A line just above the border of its class can also be near a shorter one.
    below = (size - allowed_edits(own - 1, edits) < own * CHARS_PER_EDIT) & (own * CHARS_PER_EDIT > min_chars)
    cut = sized.withColumn("length", F.explode(F.when(below, F.array(own, own - 1)).otherwise(F.array(own))))
    cut = cut.withColumn("edits", allowed_edits(F.col("length"), edits))
    # Rows before substrings: Spark compiles expressions over rows, not those over elements of an array.
    asked = cut.select("*", F.inline(F.element_at(F.array(*[segments(e) for e in range(most + 1)]), F.col("edits") + 1)))
    width = F.floor(F.greatest(F.col("length") * CHARS_PER_EDIT, F.lit(min_chars)) / (F.col("edits") + 1)).cast("int")
    start = F.when(F.col("from_end"), size - (F.col("steps") + 1) * width).otherwise(F.col("steps") * width)
    # A substring is found by counting from the start of its text, so each segment is cut from a
    # long line once, with the characters behind it, and what lies aside from that piece.
    pieces = asked.select("id", "length", "edits", "segment", "steps", (width - F.col("steps")).alias("width"), F.substring("line", start + 1, width).alias("piece"))
    looked_up = pieces.select("*", F.explode(F.sequence(F.lit(0), F.col("steps"))).alias("aside"))
    content = F.substring("piece", F.col("aside") + 1, F.col("width"))
    mark = F.col("edits") * 2 + (F.col("aside") != 0).cast("int")
    return looked_up.select(F.xxhash64("length", "segment", content).alias("place"), "id", mark.alias("mark"))


def letter_counts(line: Column) -> Column:
    """How often each of ``LETTERS`` occurs, modulo 32, five bits each."""
    packed = F.lit(0).cast("long")
    for i, letter in enumerate(LETTERS):
        n = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(letter), F.lit("")))
        packed = packed.bitwiseOR(F.shiftleft(n.bitwiseAND(F.lit(31)).cast("long"), 5 * i))
    return packed


def may_be_near(a: Column, b: Column) -> Column:
    """Whether one of two lines has its own segment in their place, and their
    lengths and letter counts differ by no more than the edits can make them:
    each changes two counts by one at most."""
    difference = F.lit(0).cast("long")
    for i in range(len(LETTERS)):
        x, y = (F.shiftright(line["letters"], 5 * i).bitwiseAND(F.lit(31).cast("long")) for line in (a, b))
        difference = difference + F.least(F.abs(x - y), 32 - F.abs(x - y))
    edits = F.shiftright(a["mark"], 1)
    own = a["mark"].bitwiseAND(b["mark"]).bitwiseAND(F.lit(1)) == 0
    return own & (F.abs(a["size"] - b["size"]) <= edits) & (difference <= edits * 2)


def shared_places(lines: DataFrame, edits: int | None, min_chars: int) -> DataFrame:
    """The :func:`places` in which different lines meet, one of them with its own
    segment, and whether they are ``crowded``. Copies of a line meet in many more,
    where all only look up."""
    sized = lines.select("id", "line", F.char_length("line").alias("size")).where(F.col("size") >= min_chars)
    there = Window.partitionBy("place")
    found = places(sized, edits, min_chars).select(
        "*", F.min("id").over(there).alias("least"), F.max("id").over(there).alias("most"), F.min("mark").over(there).alias("own"),
        (F.count("*").over(there) > CROWD).alias("crowded"),
    )
    return found.where("least < most and own % 2 = 0").drop("least", "most", "own")


def least_edits(parts: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The fewest edits that turn each of the equally long ``parts`` into some
    substring of ``text``."""
    along = np.arange(len(text) + 1, dtype=np.int32)
    row = np.zeros((len(parts), len(text) + 1), np.int32)
    for i in range(parts.shape[1]):
        below = row + 1
        np.minimum(below[:, 1:], row[:, :-1] + (parts[:, i : i + 1] != text), out=below[:, 1:])
        row = np.minimum.accumulate(below - along, axis=1) + along
    return row.min(axis=1)


def changed_parts(one: str, other: str) -> list[tuple[int, int]]:
    """The parts of ``one`` that ``other`` doesn't hold, in their order and side
    by side, each with the edits it takes at least to have it there."""
    starts = range(0, len(one) - PART_CHARS + 1, max(PART_CHARS, len(one) // MAX_PARTS))
    changed, aside, end = [], 0, 0
    for part, start in enumerate(starts):
        at = other.find(one[start : start + PART_CHARS], max(end, start + aside - PART_CHARS * 2), max(0, start + aside + PART_CHARS * 3))
        if at < 0:
            changed.append(part)
        else:
            aside, end = at - start, at + PART_CHARS
    if not changed:
        return []
    letters, text = (np.frombuffer(x.encode("utf-32-le", "surrogatepass"), "<u4") for x in (one, other))
    costs = least_edits(np.stack([letters[starts[i] : starts[i] + PART_CHARS] for i in changed]), text)
    return list(zip(changed, costs.tolist()))


def with_parts(lines: DataFrame) -> DataFrame:
    """The :func:`changed_parts` between the texts ``one`` and ``line``, as
    ``parts`` behind the other columns."""
    schema = lines.drop("one", "line").schema
    names = schema.names
    kind = pa.list_(pa.struct([("part", pa.int32()), ("cost", pa.int32())]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = zip(batch.column("one").to_pylist(), batch.column("line").to_pylist())
            parts = [[{"part": part, "cost": cost} for part, cost in changed_parts(*pair)] for pair in texts]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(parts, kind)], [*names, "parts"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
    return lines.mapInArrow(compare, f"{fields}, parts array<struct<part: int, cost: int>>")


def crowded_pairs(met: DataFrame, earliest: DataFrame, near: DataFrame, texts: DataFrame) -> DataFrame:
    """``a, b``: earlier and later lines that meet in crowded places and may be
    near, ``b`` not being one of ``near``.

    Parts of the earliest line that ``a`` holds whole cost as many edits between
    ``a`` and ``b`` as ``b`` needs to have them too. So ``b`` only looks for lines
    changed in one of a few parts that together cost more than is allowed, the
    parts that the fewest lines changed. If it has none, it looks at all (-1).
    """
    group = ["first", "edits"]
    crowd = met.where("crowded").join(earliest, "place").groupBy("b.at", F.shiftright("b.mark", 1).alias("edits"), "b.size", "b.letters")
    crowd = crowd.agg(F.collect_set("a.at").alias("firsts")).select("*", F.explode("firsts").alias("first"))
    both = crowd.join(texts.select(F.col("at").alias("first"), F.col("line").alias("one")), "first").join(texts.select("at", "line"), "at")
    lines = with_parts(both).select(*group, F.struct("at", (F.col("edits") * 2).alias("mark"), "size", "letters", "firsts", "parts").alias("b"))
    lines = stored_without_shuffles(lines, "crowded-lines")
    every = F.array(F.struct(F.lit(-1).alias("part"), F.lit(0).alias("cost")))
    parts = lines.select("*", F.inline(F.concat(every, "b.parts")))
    changes = parts.groupBy(*group, "part").agg(F.count("*").alias("n"))
    left = parts.join(near.select(F.col("at").alias("near")), F.col("b.at") == F.col("near"), "left_anti").join(changes, [*group, "part"])
    own = Window.partitionBy(*group, "b.at")
    so_far = F.sum("cost").over(own.orderBy("n", "part").rowsBetween(Window.unboundedPreceding, 0))
    asked = left.select("*", F.sum("cost").over(own).alias("all"), (so_far - F.col("cost")).alias("before"))
    asked = asked.where(F.when(F.col("all") <= F.col("edits"), F.col("part") == -1).otherwise((F.col("cost") > 0) & (F.col("before") <= F.col("edits"))))
    pairs = asked.select(*group, "part", "b").join(parts.select(*group, "part", F.col("b").alias("a")), [*group, "part"])
    undone = [
        F.aggregate(f"{x}.parts", F.lit(0), lambda n, c: n + F.when(F.array_contains(f"{y}.parts.part", c["part"]), 0).otherwise(c["cost"]))
        for x, y in ("ab", "ba")
    ]
    # Two lines that share several earliest ones are compared by one of them only.
    once = F.array_min(F.array_intersect("a.firsts", "b.firsts")) == F.col("first")
    pairs = pairs.where((F.col("a.at") < F.col("b.at")) & may_be_near(F.col("a"), F.col("b")) & once & (F.greatest(*undone) <= F.col("edits")))
    return pairs.select(F.col("a.at").alias("a"), F.col("b.at").alias("b"))


def near_earlier(pairs: DataFrame, texts: DataFrame, edits: int | None) -> DataFrame:
    """``at`` of the lines ``b`` that are near their line ``a``."""
    pairs = stored_without_shuffles(pairs.distinct(), "line-pairs")
    a, b = (texts.select(F.col("at").alias(x), F.col("line").alias(f"line_{x}")) for x in "ab")
    one, other = F.col("line_a"), F.col("line_b")
    allowed = allowed_edits(length_class(F.least(F.char_length(one), F.char_length(other))), edits)
    close = F.lit(False)
    for e in range(1, MAX_EDITS + 1) if edits is None else [edits]:
        close = F.when(allowed == e, F.levenshtein(one, other, e) >= 0).otherwise(close)
    near = pairs.join(a, "a").join(b, "b").where(close).select(F.col("b").alias("at")).distinct()
    return stored_without_shuffles(near, "repeated-lines")


def near_repeats(lines: DataFrame, edits: int | None, min_chars: int) -> DataFrame:
    """``id`` of the lines that are near an earlier one."""
    met = stored_without_shuffles(shared_places(lines, edits, min_chars), "shared-places")
    # Numbers in the order of the lines: the smaller of two is the earlier line.
    texts = lines.join(met.select("id").distinct(), "id", "left_semi").orderBy("first").withColumn("at", F.monotonically_increasing_id())
    texts = stored_without_shuffles(texts.select("id", "at", "line"), "near-lines")
    measured = texts.select("id", "at", F.char_length("line").alias("size"), letter_counts(F.col("line")).alias("letters"))
    line = F.struct("at", "mark", "size", "letters")
    met = stored_without_shuffles(met.join(measured, "id").select("place", "crowded", "at", line.alias("b")), "met-lines")
    earliest = met.groupBy("place").agg(F.min("b").alias("a"))
    pair = (F.col("a.at").alias("a"), F.col("b.at").alias("b"))
    by_first = met.join(earliest, "place").where((F.col("a.at") < F.col("b.at")) & may_be_near(F.col("a"), F.col("b")))
    near = near_earlier(by_first.select(*pair), texts, edits)
    left = met.where("not crowded").join(near, "at", "left_anti").select("place", "b")
    others = left.join(met.select("place", F.col("b").alias("a")), "place")
    others = others.where((F.col("a.at") < F.col("b.at")) & may_be_near(F.col("a"), F.col("b")))
    others = others.select(*pair).unionByName(crowded_pairs(met, earliest, near, texts))
    near = near.unionByName(near_earlier(others, texts, edits))
    return texts.select("id", "at").join(near, "at", "left_semi").select("id")


def kept_lines(docs: DataFrame, key: str, text: str, edits: int | None, min_chars: int) -> DataFrame:
    """``key``, ``row`` (a hash of the text) and ``own``: the numbers of the
    lines, blank ones aside, that each document keeps."""
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("row"), F.posexplode(F.split(text, "\n")).alias("at", "line"))
    order = F.struct(F.col("key").isNull().alias("last"), "key", "row", "at")
    lines = rows.where(F.trim("line") != "").groupBy(F.xxhash64("line").alias("id"), F.hash("line").alias("more")).agg(
        F.min(order).alias("first"), F.first("line").alias("line")
    )
    lines = stored_without_shuffles(lines.drop("more"), "lines")
    kept = lines.select("id", "first").join(near_repeats(lines, edits, min_chars), "id", "left_anti")
    return kept.groupBy("first.key", "first.row").agg(F.collect_list("first.at").alias("own"))


def rebuilt(text: Column, own: Column) -> Column:
    """A text with its ``own`` lines and its blank ones, in order: ``text``,
    ``n_lines`` before and ``n_kept``."""
    def build(x: Column) -> Column:
        blank = F.filter(F.transform(x["lines"], lambda line, i: F.when(F.trim(line) == "", i)), lambda i: i.isNotNull())
        at = F.array_sort(F.concat(x["own"], blank))
        kept = F.transform(at, lambda i: F.get(x["lines"], i))
        return F.struct(F.array_join(kept, "\n").alias("text"), F.size(x["lines"]).alias("n_lines"), F.size(kept).alias("n_kept"))

    # One element, so that the text is split once and not for every line.
    parts = F.struct(F.split(text, "\n").alias("lines"), F.coalesce(own, F.array().cast("array<int>")).alias("own"))
    return F.transform(F.when(text.isNotNull(), F.array(parts)), build)[0]


def remove_repeated_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", edits: int | None = None, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Texts without the lines that occur earlier in the corpus.

    Documents come in the order of their keys. A line stays where it occurs
    first, unless an earlier line is within ``edits`` edits of it, by default one
    for every 24 characters of the shorter line, from one to six; lines under
    ``min_chars`` characters are only compared exactly, and blank lines always
    stay. Returns the columns of ``docs`` with the new ``text``, and ``n_lines``
    and ``n_removed``, which replace columns of these names, for every row. A
    null text stays null. A null key comes after all others. Rows that agree in
    key and text are one document and keep the same lines; those that only
    repeat a key come one after another.
    """
    kept = kept_lines(docs, key, text, edits, min_chars)
    columns = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"))
    same = F.col("doc")[key].eqNullSafe(F.col("key")) & (F.xxhash64(F.col("doc")[text]) == F.col("row"))
    # The kept lines grow with the corpus, so they are not broadcast at any size.
    found = whole.join(kept.hint("merge"), same, "left").select("doc", rebuilt(F.col("doc")[text], F.col("own")).alias("new"))
    return found.select(
        *[(F.col("new.text") if c == text else F.col("doc")[c]).alias(c) for c in columns],
        F.coalesce("new.n_lines", F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.col("new.n_lines") - F.col("new.n_kept"), F.lit(0)).cast("long").alias("n_removed"),
    )
