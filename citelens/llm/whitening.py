"""Whitening of embeddings from exact cross-products.

Components become whole numbers in steps of 1/1024. Their covariance needs the
sum of ``x_i * x_j`` over all rows for every two dimensions. Each task takes
those sums from bits: it shifts a dimension so that its smallest value is 0,
packs each of the remaining bit planes across the rows into words, and adds up
``2**(a + b)`` times the number of rows that have bit ``a`` of one dimension
and bit ``b`` of the other. Sums of whole numbers don't depend on how rows are
dealt over tasks, so the covariance is centred without rounding, and only its
eigenvectors are floating-point results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelens.llm.storage import stored

COMPONENTS = 8
STEPS = 1024  # whole numbers per unit of a component
SHIFT = 100_000
LARGEST = 2**62  # larger values count as this
PIECE_BITS = 40  # sums leave the tasks in pieces that a long can add up
BLOCK_WORDS = 1 << 20


def usable(vector: Column) -> Column:
    """Whether a vector has components, and all of them are finite numbers."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & (F.size(vector) > 0), F.lit(False))


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """Components as whole numbers, one row for each vector."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    steps = np.clip(np.floor(values * STEPS), -float(LARGEST // 2), float(LARGEST // 2))
    return steps.astype(np.int64) + SHIFT


def bit_planes(values: np.ndarray) -> np.ndarray:
    """The bits of unsigned ``values`` (rows, dimensions) as words that run
    along the rows: planes, dimensions, words."""
    rows, dims = values.shape
    planes = int(values.max()).bit_length()
    packed = np.zeros((planes, dims, -(-rows // 64) * 8), np.uint8)
    for p in range(planes):
        bits = np.packbits(((values >> np.uint64(p)) & np.uint64(1)).astype(np.uint8), axis=0)
        packed[p, :, : len(bits)] = bits.T
    return packed.view(np.uint64)


def shared_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many rows have a bit in both planes, for every two dimensions."""
    dims, words = a.shape
    step = max(1, BLOCK_WORDS // max(1, dims * words))
    parts = [np.bitwise_count(a[i : i + step, None] & b[None]).sum(axis=2, dtype=np.int64) for i in range(0, dims, step)]
    return np.concatenate(parts)


def cross_products(x: np.ndarray) -> np.ndarray:
    """Exact sums over the rows of ``x`` of the products of every two columns,
    as Python integers. The first row and column belong to a constant 1, so
    they hold the number of rows and the sums of the columns."""
    rows, dims = x.shape
    low = x.min(axis=0)
    planes = bit_planes((x - low).astype(np.uint64))
    levels = np.zeros((2 * len(planes), dims, dims), np.int64)
    sums = np.zeros(dims, object)
    for a in range(len(planes)):
        sums += np.bitwise_count(planes[a]).sum(axis=1, dtype=np.int64).astype(object) << a
        for b in range(a, len(planes)):
            shared = shared_bits(planes[a], planes[b])
            levels[a + b] += shared if a == b else shared + shared.T
    shifted = np.zeros((dims, dims), object)
    for level, counts in enumerate(levels):
        if counts.any():
            shifted += counts.astype(object) << level
    low = low.astype(object)
    total = np.empty((dims + 1, dims + 1), object)
    total[0, 0], total[0, 1:] = rows, sums + rows * low
    total[1:, 0] = total[0, 1:]
    total[1:, 1:] = shifted + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)
    return total


def summed_products(rows: DataFrame, dims: int) -> np.ndarray:
    """:func:`cross_products` over all ``rows``: summed in each task, then
    over the tasks."""
    upper = np.triu_indices(dims + 1)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims + 1, dims + 1), object)
        for batch in batches:
            if batch.num_rows:
                total += cross_products(whole_numbers(batch.column("vector")))
        left, piece = total[upper], 0
        while left.any():
            part = left & (2**PIECE_BITS - 1)
            left = left >> PIECE_BITS
            if piece == 5:  # what is left here is a sign or beyond any table
                part, left = part + (left << PIECE_BITS), left * 0
            held = np.flatnonzero(part)
            yield pa.RecordBatch.from_arrays(
                [pa.array(held, pa.int32()), pa.array(np.full(len(held), piece), pa.int32()), pa.array(part[held].tolist(), pa.int64())],
                ["entry", "piece", "part"],
            )
            piece += 1

    sums = rows.select("vector").mapInArrow(scatter, "entry int, piece int, part long")
    total = np.zeros((dims + 1, dims + 1), object)
    for row in sums.groupBy("entry", "piece").agg(F.sum("part").alias("part")).toLocalIterator():
        total[upper[0][row["entry"]], upper[1][row["entry"]]] += row["part"] << (PIECE_BITS * row["piece"])
    return np.where(np.tri(dims + 1, k=-1, dtype=bool), total.T, total)


@dataclass
class Whitening:
    """What turns whole numbers into whitened components."""

    rows: int
    sums: np.ndarray  # of each dimension, Python integers
    directions: np.ndarray  # dimensions, components; of length one
    variances: np.ndarray  # of each component; 0 where rows don't differ
    trace: float

    @staticmethod
    def fit(products: np.ndarray, components: int) -> Whitening:
        """From :func:`cross_products`. The covariance is centred in integers."""
        rows, sums = products[0, 0], products[0, 1:]
        centred = rows * products[1:, 1:] - np.outer(sums, sums)
        covariance = (centred / rows**2).astype(np.float64)
        variances, directions = np.linalg.eigh(covariance)
        variances, directions = variances[::-1][:components], directions[:, ::-1][:, :components]
        noise = len(sums) * np.finfo(np.float64).eps * max(variances[0], 0)
        return Whitening(rows, sums, directions, np.where(variances > noise, variances, 0), float(np.trace(covariance)))

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``rows * x - sums``, exactly."""
        largest = max(self.rows * int(np.abs(x).max()), max(abs(s) for s in self.sums))
        kind = np.int64 if largest < LARGEST else object
        return self.rows * x.astype(kind) - self.sums.astype(kind)

    def squares(self, deviations: np.ndarray) -> np.ndarray:
        """Exact sum of squares of each row."""
        largest = int(np.abs(deviations).max())
        if largest**2 * deviations.shape[1] >= LARGEST:
            deviations = deviations.astype(object)
        return (deviations * deviations).sum(axis=1)

    def whitened(self, deviations: np.ndarray) -> np.ndarray:
        """Projections scaled to a variance of one, NaN where there is none."""
        centred = (deviations / self.rows).astype(np.float64)
        with np.errstate(divide="ignore", invalid="ignore"):
            scale = np.where(self.variances > 0, 1 / np.sqrt(self.variances), np.nan)
        return centred @ self.directions * scale


def identity_error(rows: DataFrame, components: list[int]) -> float | None:
    """Largest difference between the covariance of the stored ``whitened``
    components and the identity, measured over all rows."""
    pairs = [(i, j) for i in components for j in components if i <= j]
    if not pairs:
        return None
    w = F.col("whitened")
    found = rows.agg(*[F.covar_pop(w[i], w[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """The first principal components of every vector, scaled to variance one.

    Returns a row for each vector and component: ``key``; ``component``, from 1
    by falling variance; ``n``, the number of vectors; ``deviation``, the sum
    over the dimensions of ``(n * x - sum of x) ** 2``, exact, null beyond 38
    digits; ``whitened``; ``explained``, the component's share of the whole
    variance; and ``identity_error``, how far the covariance of ``whitened``
    is from the identity at most.

    Vectors that are null or empty, or hold null or non-finite components,
    take no part, nor do those of another length than the most frequent one.
    Rows that repeat a key, or have none, count and are returned one by one.
    Where all rows agree in a component, ``whitened`` is null; where they are
    all equal, ``explained`` and ``identity_error`` are null as well.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector")).where(usable(F.col("vector")))
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, deviation decimal(38,0), whitened array<double>"
    lengths = rows.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if lengths is None:
        none = vectors.sparkSession.createDataFrame([], f"{schema}, component int, n long, explained double, identity_error double")
        return none.select(F.col("key").alias(key), "component", "n", "deviation", F.element_at("whitened", 1).alias("whitened"), "explained", "identity_error")
    rows = rows.where(F.size("vector") == lengths["dims"])
    fitted = Whitening.fit(summed_products(rows, lengths["dims"]), components)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            deviations = fitted.deviations(whole_numbers(batch.column("vector")))
            squares = fitted.squares(deviations)
            if squares.dtype == object:
                squares = [s if s < 10**38 else None for s in squares.tolist()]
            found = fitted.whitened(deviations)
            flat = pa.array(found.ravel(), pa.float64(), from_pandas=True)
            ends = pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(squares, pa.decimal128(38, 0)) if isinstance(squares, list) else pa.array(squares).cast(pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(ends, flat)],
                ["key", "deviation", "whitened"],
            )

    projected = stored(rows.mapInArrow(project, schema), "whitened")
    error = identity_error(projected, np.flatnonzero(fitted.variances).tolist())
    shares = [F.lit(float(v / fitted.trace) if fitted.trace > 0 else None).cast("double") for v in fitted.variances]
    return projected.select(
        "key", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        F.col("key").alias(key),
        (F.col("place") + 1).cast("int").alias("component"),
        F.lit(fitted.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.array(*shares)[F.col("place")].alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
