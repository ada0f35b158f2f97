"""Token counts of documents in flat token files that have no index.

Such files hold token ids of a fixed width one after another, and an
end-of-document id after each document. They are scanned in blocks, so one
large file is read by many tasks: a first pass finds how many separators each
block holds and where its last one ends, a prefix scan over these summaries
tells every block the number and the start of the document it begins in, and
a second pass returns the documents that end in the block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citelens.llm.storage import stored

BLOCK_BYTES = 16 * 1024**2


def read_block(path: str, start: int, size: int) -> bytes:
    """``size`` bytes of a file from ``start``, on any store that Arrow reads."""
    if path.startswith("file:/"):
        path = "file:///" + path.removeprefix("file:").lstrip("/")
    files, name = FileSystem.from_uri(path)
    with files.open_input_file(name) as file:
        return file.read_at(size, start)


def file_blocks(spark: SparkSession, folder: str, width: int, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``path, block, start, size, last`` of every block of the files in a
    folder, in bytes. Files are listed, not read. A file that doesn't hold
    whole ids stops the job; an empty one has no blocks."""
    step = max(1, block_bytes // width) * width
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    broken = F.raise_error(F.concat(F.lit("not a whole number of ids: "), F.col("path"))).cast("long")
    files = files.select("path", F.when(F.col("length") % width == 0, F.col("length")).otherwise(broken).alias("length"))
    blocks = F.sequence(F.lit(0).cast("long"), F.ceil(F.col("length") / step) - 1)
    start = F.col("block") * step
    return (
        files.where("length > 0")
        .select("path", "length", F.explode(blocks).alias("block"))
        .select("path", "block", start.alias("start"), F.least(F.lit(step), F.col("length") - start).alias("size"),
                (start + step >= F.col("length")).alias("last"))
    )


def count_tokens(
    spark: SparkSession, folder: str, separator: int, width: int = 2, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """The documents of all token files in a folder.

    ``separator`` is the end-of-document id, ``width`` the bytes of an id (2
    or 4, little-endian, unsigned). Returns ``path``, ``document`` (its number
    in the file, from 0), ``start`` (token offset in the file), ``n_tokens``
    without the separator, and ``ended``, false for tokens after a file's
    last separator. Two separators in a row enclose a document of 0 tokens.
    """
    kind = np.dtype(f"<u{width}")
    listed = file_blocks(spark, folder, width, block_bytes)
    tasks = spark.sparkContext.defaultParallelism * 4
    blocks = stored(listed.repartition(tasks, "path", "block"), "blocks")

    def ends(path: str, start: int, size: int) -> np.ndarray:
        """Token offsets just after the separators of a block."""
        return np.flatnonzero(np.frombuffer(read_block(path, start, size), kind) == separator) + start // width + 1

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.to_pylist()):
                found = ends(row["path"], row["start"], row["size"])
                columns = [pa.array([len(found)], pa.int64()), pa.array([int(found[-1]) if len(found) else 0], pa.int64())]
                own = batch.slice(i, 1)
                yield pa.RecordBatch.from_arrays([*own.columns, *columns], [*own.schema.names, "ended", "open"])

    summary = stored(blocks.mapInArrow(summarise, f"{fields(blocks)}, ended long, open long"), "separators")
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        *blocks.columns,
        F.coalesce(F.sum("ended").over(before), F.lit(0)).alias("document"),
        F.coalesce(F.max("open").over(before), F.lit(0)).alias("open"),
    ).repartition(tasks, "path", "block")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = ends(row["path"], row["start"], row["size"])
                starts = np.concatenate([[row["open"]], found])
                lengths = found - starts[:-1] - 1
                ended = np.ones(len(found), bool)
                rest = (row["start"] + row["size"]) // width - int(starts[-1])
                if row["last"] and rest:
                    lengths, ended = np.append(lengths, rest), np.append(ended, False)
                n = len(lengths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["path"]] * n, pa.string()), pa.array(row["document"] + np.arange(n)),
                     pa.array(starts[:n].astype(np.int64)), pa.array(lengths.astype(np.int64)), pa.array(ended)],
                    ["path", "document", "start", "n_tokens", "ended"],
                )

    return carried.mapInArrow(documents, "path string, document long, start long, n_tokens long, ended boolean")


def fields(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)
