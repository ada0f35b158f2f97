"""Readers and writers for the five input tables and the job outputs."""

from citelens.sources.csv import NULL_MARKERS, read_csv_inferred, read_csv_table
from citelens.sources.sinks import write_csv, write_parquet
from citelens.sources.tables import read_raw, read_table, table_path

__all__ = [
    "NULL_MARKERS",
    "read_csv_inferred",
    "read_csv_table",
    "read_raw",
    "read_table",
    "table_path",
    "write_csv",
    "write_parquet",
]
