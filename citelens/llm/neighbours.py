"""Nearest neighbours by cosine, with multiprobe p-stable hashing.

Vectors of length one are nearer in angle exactly when they are nearer in
distance, so each is hashed by a few random projections, cut into cells of
equal width (a p-stable hash). A query visits its own cell in every table and
then the neighbouring cells in the order in which they are likely to hold its
neighbours: the smaller the squared distance from the query to the cell
borders it crosses, the sooner. Rows of all visited cells are candidates, and
their exact cosines decide.

The hash is fitted on a bounded sample: it takes the finest cells, and then
the fewest probes up to ``MAX_PROBES``, that find ``recall`` of the sample's
true neighbours. Every
row is indexed. A query that finds too few candidates is compared with all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citelens.llm.sampling import hash_bound
from citelens.llm.storage import stored

SAMPLE_ROWS = 10_000
SAMPLE_QUERIES = 400
TABLES = 6
MAX_PROBES = 16
RECALL = 0.95
CELL_ROWS = 200
BLOCK_ROWS = 4_000
WIDTH = 2.0  # of a cell; a projection of a vector of length one deviates by 1


@dataclass
class Hash:
    """``tables`` of ``depth`` projections each, and how many cells a query visits."""

    directions: np.ndarray  # tables, depth, dimensions
    offsets: np.ndarray  # tables, depth
    probes: int

    def positions(self, unit: np.ndarray) -> np.ndarray:
        """Place of each vector on each projection, in cell widths."""
        return np.einsum("nd,tkd->ntk", unit, self.directions) / WIDTH + self.offsets

    @staticmethod
    def cells(whole: np.ndarray) -> np.ndarray:
        """One number for each cell of a table, from its whole positions."""
        code = np.full(whole.shape[:-1], 17, np.int64)
        for k in range(whole.shape[-1]):
            code = code * np.int64(1_000_003) + whole[..., k].astype(np.int64)
        return code

    def index(self, unit: np.ndarray) -> np.ndarray:
        """The cell of each vector in each table."""
        return self.cells(np.floor(self.positions(unit)))

    def visits(self, unit: np.ndarray) -> np.ndarray:
        """The cells each query visits in each table, likeliest first."""
        place = self.positions(unit)
        home = np.floor(place)
        steps = neighbour_steps(place.shape[-1])
        below, above = (place - home) ** 2, (home + 1 - place) ** 2
        cost = below @ (steps < 0).T.astype(float) + above @ (steps > 0).T.astype(float)
        order = np.argsort(cost, axis=-1, kind="stable")[..., : self.probes]
        return self.cells(home[:, :, None, :] + steps[order])


def neighbour_steps(depth: int) -> np.ndarray:
    """Moves to cells that differ by one in up to three projections."""
    found = [np.zeros(depth, int)]
    for n in range(1, min(3, depth) + 1):
        for at in combinations(range(depth), n):
            for signs in product((-1, 1), repeat=n):
                step = np.zeros(depth, int)
                step[list(at)] = signs
                found.append(step)
    return np.array(found)


def usable(vector: Column) -> Column:
    """Whether a vector can take part: not null, empty or zero, without null
    or non-finite components."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vectors in double precision, as they are and scaled to length one."""
    raw = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    scaled = raw / np.abs(raw).max(axis=1, keepdims=True)
    return raw, scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit(sample: np.ndarray, rows: int, neighbours: int, recall: float = RECALL, tables: int = TABLES) -> Hash:
    """A hash for ``rows`` vectors like those of ``sample`` (of length one).

    Few rows need no projection: all of them share one cell.
    """
    random = np.random.default_rng(7)
    dims = sample.shape[1] if len(sample) else 1
    queries = sample[:SAMPLE_QUERIES]
    near = np.argsort(-(queries @ sample.T), axis=1)[:, 1 : neighbours + 1]
    for depth in range(int(np.log(max(1, rows / CELL_ROWS)) / np.log(2.5)), 0, -1):
        found = Hash(random.normal(size=(tables, depth, dims)), random.random((tables, depth)), MAX_PROBES)
        cell, visits = found.index(sample)[near], found.visits(queries)
        same = cell[..., None] == visits[:, None]  # query, neighbour, table, probe
        reached = np.maximum.accumulate(same.any(axis=2), axis=2).mean(axis=(0, 1))
        if reached[-1] >= recall:
            found.probes = 1 + int(np.argmax(reached >= recall))
            return found
    return Hash(np.empty((1, 0, dims)), np.empty((1, 0)), 1)


def block_matches(queries: pa.Table, rows: pa.Table, neighbours: int) -> pa.Table:
    """The nearest ``rows`` of each query within one block; equal cosines go
    to the smaller id."""
    ids, query_ids = rows["id"].to_numpy(), queries["id"].to_numpy()
    raw, unit = unit_rows(rows["vector"].combine_chunks())
    query_raw, query_unit = unit_rows(queries["vector"].combine_chunks())
    found_q, found_v = [], []
    for start in range(0, len(query_ids), 500):
        part = slice(start, start + 500)
        near = np.round(query_unit[part] @ unit.T, 12)
        near[query_ids[part, None] == ids] = -np.inf
        order = np.lexsort((np.broadcast_to(ids, near.shape), -near))[:, :neighbours]
        q = np.repeat(np.arange(len(query_ids))[part], order.shape[1])
        other = query_ids[q] != ids[order.ravel()]
        found_q.append(q[other])
        found_v.append(order.ravel()[other])
    q, v = np.concatenate(found_q), np.concatenate(found_v)
    dot = lambda a, b: np.einsum("ij,ij->i", a, b)
    score = dot(query_raw[q], raw[v]) / (np.sqrt(dot(query_raw[q], query_raw[q])) * np.sqrt(dot(raw[v], raw[v])))
    return pa.table({"query_id": query_ids[q], "vec_id": ids[v], "score": score})


def hashed(vectors: DataFrame, cells: Hash, queries: bool) -> DataFrame:
    """A row for each table and cell that a vector lies in, or that it visits."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                unit = unit_rows(part.column("vector"))[1]
                found = cells.visits(unit) if queries else cells.index(unit)[..., None]
                n, tables, probes = found.shape
                own = part.take(pa.array(np.repeat(np.arange(n), tables * probes)))
                table = np.tile(np.repeat(np.arange(tables, dtype=np.int32), probes), n)
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(table), pa.array(found.ravel())], ["id", "vector", "table", "cell"]
                )

    return vectors.mapInArrow(spread, "id long, vector array<float>, table int, cell long")


def matches(queries: DataFrame, rows: DataFrame, neighbours: int, block_rows: int) -> DataFrame:
    """The nearest rows of each query in every cell they share.

    Cells with many rows are dealt into blocks of about ``block_rows``, and
    their queries go to each, so no task gathers a frequent cell.
    """
    sizes = rows.groupBy("table", "cell").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    sizes = stored(sizes, "cells")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = rows.join(sizes, ["table", "cell"]).withColumn("block", block).drop("blocks")
    sent = queries.join(sizes, ["table", "cell"]).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    key = ["table", "cell", "block"]

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return block_matches(left, right, neighbours)

    probed = sent.select(*key).distinct()
    return (
        sent.drop("blocks").groupBy(*key)
        .cogroup(dealt.join(probed, key, "left_semi").groupBy(*key))
        .applyInArrow(compare, "query_id long, vec_id long, score double")
    )


def nearest(
    vectors: DataFrame,
    is_query: Column,
    neighbours: int = 5,
    key: str = "vec_id",
    vector: str = "embedding",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """The ``neighbours`` nearest other rows of each query row.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    cosine in double precision; all others if there are fewer. Equal cosines
    go to the smaller id. Rows without an id, and vectors that are null,
    empty, zero or hold null or non-finite components, take no part. Rows
    that repeat an id are one row, that with the smallest vector.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<float>").alias("vector"), is_query.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("vector")))
    rows = stored(rows.groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")), "vectors")
    total = rows.count()
    picked = rows.where(F.xxhash64("id") <= hash_bound(SAMPLE_ROWS, total)).select("vector").toArrow()
    sample = unit_rows(picked["vector"].combine_chunks())[1] if picked.num_rows else np.empty((0, 1))
    cells = fit(sample, total, neighbours)
    queries, rows = rows.where("asks").drop("asks"), rows.drop("asks")

    def ranked(found: DataFrame) -> DataFrame:
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours)

    first = stored(ranked(matches(hashed(queries, cells, True), hashed(rows, cells, False), neighbours, block_rows)), "neighbours")
    wanted = min(neighbours, total - 1)
    complete = first.groupBy("query_id").count().where(F.col("count") >= wanted).select(F.col("query_id").alias("id"))
    everywhere = {"table": F.lit(0), "cell": F.lit(0).cast("long")}
    short = stored(queries.join(complete, "id", "left_anti").withColumns(everywhere), "queries")
    if not short.isEmpty():
        rest = ranked(matches(short, rows.withColumns(everywhere), neighbours, block_rows))
        first = first.join(complete.withColumnRenamed("id", "query_id"), "query_id", "left_semi").unionByName(rest)
    return first.select("query_id", "rank", "vec_id", "score")
