"""CSV delivery of the input tables.

Files carry a header row. Fields that contain the separator, a quote or a
line break are quoted, with quotes doubled inside; an empty field is null.
Every file's own header names its columns, so files of one table may list
them in different orders. Fields are read as text and converted by column
name, so ids such as ``0704.0010`` keep every character.
"""

from __future__ import annotations

import csv
from collections.abc import Collection, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citelens.schemas import TABLES
from citelens.session import first_line
from citelens.sources.typed import typed

# Fields that deliveries write for a missing value.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "NULL", "null")

WHOLE_NUMBER = r"^-?[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INFINITE = r"^[+-]?(?i:inf|infinity)$"


def csv_headers(spark: SparkSession, path: str | list[str]) -> dict[str, list[str]]:
    """The column names of every CSV file under ``path``, or in a list of paths. Reads one line of
    each file; an empty file has no columns and is left out."""
    files = [unquote(f) for f in spark.read.text(path).inputFiles()]
    with ThreadPoolExecutor(16) as pool:
        lines = list(pool.map(lambda file: first_line(spark, file), files))
    return {f: next(csv.reader([line.removeprefix("\ufeff")])) for f, line in zip(files, lines) if line}


def read_csv_text(
    spark: SparkSession,
    path: str | list[str],
    multi_line: bool = True,
    null_markers: Collection[str] = (),
    required: Iterable[str] = (),
) -> DataFrame:
    """All columns of the CSV files under ``path`` as text.

    Each file is bound by its own header; files with equal headers are one
    scan. A column that only some files have is null in the others, unless it
    is ``required``: then a file without it stops the read. Fields equal to one
    of ``null_markers`` are null, quoted or not.

    ``multi_line`` allows quoted line breaks inside fields; it reads each
    file in one task, so deliver many moderate files rather than one large
    one. Turn it off for files known to have no such fields to let Spark
    split large files.
    """
    required = list(required)
    scans: dict[tuple[str, ...], list[str]] = {}
    for file, header in csv_headers(spark, path).items():
        missing = [c for c in required if c not in header]
        if missing:
            raise ValueError(f"{file}: missing required column(s) {missing}")
        scans.setdefault(tuple(header), []).append(file)
    if not scans:
        raise ValueError(f"{path}: no CSV file with a header")
    reader = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "FAILFAST")
    )
    parts = [
        reader.schema(", ".join(f"`{c}` string" for c in header)).csv(files) for header, files in sorted(scans.items())
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    if null_markers:
        rows = rows.select(*[F.when(~F.col(f"`{c}`").isin(*null_markers), F.col(f"`{c}`")).alias(c) for c in rows.columns])
    return rows


def read_csv_table(
    spark: SparkSession,
    path: str | list[str],
    table: str,
    multi_line: bool = True,
    keep_extra: bool = False,
    null_markers: Collection[str] = (),
) -> DataFrame:
    """A CSV-delivered table with its declared column types.

    Fails on a file without a declared column and on numeric fields that are
    not numbers. Whole-number columns accept ``1.0`` as 1.
    """
    return typed(read_csv_text(spark, path, multi_line, null_markers, TABLES[table]), table, keep_extra)


def found_types(text: DataFrame) -> dict[str, str]:
    """The type of each text column, judged from all its values.

    ``bigint`` if all are whole numbers of 64 bits, else ``double`` if all are
    decimal numbers or infinite, else ``string``; a column without values is
    ``string``. Nulls don't matter. Each task keeps three counts a column, so
    one pass with a partial aggregate decides.
    """
    def matching(condition: Column) -> Column:
        return F.count(F.when(condition, 1))

    counts = []
    for i, name in enumerate(text.columns):
        x = F.col(f"`{name}`")
        counts += [
            F.count(x).alias(f"n{i}"),
            matching(x.rlike(WHOLE_NUMBER) & x.try_cast("bigint").isNotNull()).alias(f"whole{i}"),
            matching(x.rlike(DECIMAL_NUMBER) | x.rlike(INFINITE)).alias(f"decimal{i}"),
        ]
    row = text.agg(*counts).first()
    types = {}
    for i, name in enumerate(text.columns):
        n = row[f"n{i}"]
        types[name] = "string" if not n else "bigint" if row[f"whole{i}"] == n else "double" if row[f"decimal{i}"] == n else "string"
    return types


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    multi_line: bool = True,
    null_markers: Collection[str] = (),
) -> DataFrame:
    """CSV files of a table with no declared schema, with the types found in
    all of its values (see :func:`found_types`), which reads the files twice.

    Prefer :func:`read_csv_table` for the input tables: found types turn an id
    such as ``0704.0010`` into a number.
    """
    text = read_csv_text(spark, path, multi_line, null_markers)
    return text.select(*[F.col(f"`{name}`").cast(kind).alias(name) for name, kind in found_types(text).items()])
