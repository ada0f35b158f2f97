"""The input tables of a folder, read with their declared column types.

A table is Parquet (``<table>.parquet``) or, where the folder has none, as
delivered: CSV files (``<table>.csv``, a file or a folder of them). Columns
are bound by name, never by position, and cast to the declared type; a cast
that already matches is removed by the optimizer, so a typed read of a
well-formed Parquet table costs nothing extra and keeps predicate pushdown
and column pruning intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citelens.session import path_exists
from citelens.sources.csv import NULL_MARKERS, read_csv_table
from citelens.sources.typed import typed


def table_path(folder: str, table: str) -> str:
    """Where a table lives inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The table with all its columns: as stored, or from its CSV files with
    the declared types and surplus columns as text."""
    stored, delivered = table_path(folder, table), f"{folder.rstrip('/')}/{table}.csv"
    if not path_exists(spark, stored) and path_exists(spark, delivered):
        return read_csv_table(spark, delivered, table, keep_extra=True, null_markers=NULL_MARKERS)
    return spark.read.parquet(stored)


def read_table(
    spark: SparkSession, folder: str, table: str, keep_extra: bool = False
) -> DataFrame:
    """The declared columns of ``table``, in declared order and types.

    Fails if a declared column is missing. With ``keep_extra`` the columns
    beyond the declared ones follow, unchanged.
    """
    return typed(read_raw(spark, folder, table), table, keep_extra)
