"""Secrets in text, and which of them look live.

Three kinds are always reported: assignments to names such as ``password``,
cloud access keys and long hexadecimal strings. Other strings that look like
keys, long runs of mixed letters and digits, are candidates. Whether one is a
live credential shows in who uses it across the whole corpus: a key that many
repositories of different owners hold is a widely copied example, one that a
single owner holds is probably real. Only the latter are reported.

Spans are ``kind, start, finish`` in code points, the end exclusive. Built-in
functions find them: the pieces between the matches of a pattern and the
matches themselves, laid end to end, give the positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citelens.llm.storage import stored

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KEY_CHARS = "[A-Za-z0-9_-]"
# A run of key characters that holds a digit and letters of both cases.
CANDIDATE = (
    f"(?<!{KEY_CHARS})(?=[A-Za-z_-]*[0-9])(?=[A-Z0-9_-]*[a-z])(?=[a-z0-9_-]*[A-Z]){KEY_CHARS}{{20,}}"
)
KINDS = {"assign": ASSIGNED, "access": "AKIA[A-Z0-9]{12,}", "hex": "[0-9a-f]{32,}", "key": CANDIDATE}
BASE_KINDS = 3
MIN_SECRET_CHARS = 8
MAX_OWNERS = 2
MAX_REPOSITORIES = 3
MASK = "[secret]"
FOUND = "array<struct<kind:int,gap:int,size:int,hash:bigint,enough:boolean>>"


def matches(text: Column, kind: int, pattern: str) -> Column:
    """The leftmost non-overlapping matches of ``pattern``, in order: ``size``,
    ``gap``, the characters since the match before, a hash of the secret
    itself, and whether it is long enough."""
    values = F.transform(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda m: F.struct(
            F.char_length(m).alias("size"),
            (F.regexp_extract(m, pattern, 2) if pattern == ASSIGNED else m).alias("secret"),
        ),
    )
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    # The piece after the last match has no match beside it and is left out.
    pieces = F.filter(F.arrays_zip(gaps.alias("gap"), values.alias("match")), lambda x: x["match"].isNotNull())
    found = F.transform(pieces, lambda x: F.struct(
        F.lit(kind).alias("kind"),
        x["gap"].alias("gap"),
        x["match"]["size"].alias("size"),
        F.xxhash64(x["match"]["secret"]).alias("hash"),
        (F.char_length(x["match"]["secret"]) >= MIN_SECRET_CHARS).alias("enough"),
    ))
    return F.when(text.rlike(pattern), found.cast(FOUND)).otherwise(F.array().cast(FOUND))


def placed(found: DataFrame) -> DataFrame:
    """``row, hash`` and ``span`` (``start, kind, finish, hash``) of every secret
    of the different rows. Places are running totals over a text's matches, so
    the time for a text grows with their number and not with its square."""
    rows = found.where(F.size("found") > 0).groupBy("row").agg(F.first("found").alias("found"))
    marks = rows.select("row", F.posexplode("found").alias("place", "m")).select("row", "place", "m.*")
    so_far = Window.partitionBy("row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    marks = marks.withColumn("finish", F.sum(F.col("gap") + F.col("size")).over(so_far).cast("int")).where("enough")
    start = (F.col("finish") - F.col("size")).alias("start")
    return marks.select("row", "hash", F.struct(start, "kind", "finish", "hash").alias("span"))


def find_secrets(
    docs: DataFrame,
    owner: Column,
    repository: Column,
    key: str = "doc_id",
    text: str = "text",
    max_owners: int = MAX_OWNERS,
    max_repositories: int = MAX_REPOSITORIES,
) -> DataFrame:
    """The secrets of every row.

    Returns ``key`` and ``spans``, an array of ``start, kind, finish, hash,
    live`` by start and kind: all base secrets, and the other keys that look
    live. A secret is a copied example, not live, if more than ``max_owners``
    owners hold it in more than ``max_repositories`` repositories. Null and
    empty texts have no spans. A null owner or repository counts as one of
    its own. Rows that repeat a key are separate rows. Texts are scanned
    whole where they are read; only spans and hashes are shuffled.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    found = docs.select(
        F.col(key).alias("key"),
        F.xxhash64(owner).alias("owner"),
        F.xxhash64(repository).alias("repository"),
        F.concat(*[matches(content, i, pattern) for i, pattern in enumerate(KINDS.values())]).alias("found"),
    )
    found = stored(found.withColumn("row", F.xxhash64("key", "found")), "secrets")
    uses = found.select("owner", "repository", F.explode("found").alias("secret")).where("secret.enough")
    spread = (
        uses.groupBy("secret.hash", "owner", "repository").count()
        .groupBy("hash", "owner").agg(F.count("*").alias("repositories"))
        .groupBy("hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    copied = (F.col("owners") > max_owners) & (F.col("repositories") > max_repositories)
    verdicts = stored(spread.select("hash", (~copied).alias("live")), "owners")
    judged = (
        placed(found).join(verdicts, "hash")
        .where((F.col("span.kind") < BASE_KINDS) | F.col("live"))
        .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("span.*", "live"))).alias("spans"))
    )
    none = F.array().cast(judged.schema["spans"].dataType)
    return found.join(judged, "row", "left").select(F.col("key").alias(key), F.coalesce("spans", none).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["finish"])))


def secret_report(docs: DataFrame) -> DataFrame:
    """Secrets per document as counts, spans and a digest of the base spans.
    A document stands for a repository and its source for the owner."""
    found = find_secrets(docs, F.col("source"), F.col("doc_id"))
    base = F.filter("spans", lambda s: s["kind"] < BASE_KINDS)
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [
        (F.size("spans") - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}")
        for i, kind in enumerate(list(KINDS)[:BASE_KINDS])
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(written(base), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span, or run of overlapping spans, replaced by MASK."""
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, span: Column) -> Column:
        new = span["start"] >= done["at"]
        piece = F.concat(F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit(MASK))
        return F.struct(
            F.greatest(done["at"], span["finish"]).alias("at"),
            F.when(new, F.concat(done["parts"], F.array(piece))).otherwise(done["parts"]).alias("parts"),
        )

    def finish(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.char_length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, begin, step, finish)).otherwise(text)
