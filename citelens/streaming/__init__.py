"""The citation and author jobs kept current over files arriving in a folder.

They read folders of Parquet or CSV files as streams, keep their state in the
checkpoint folder given to them (a folder shared by the cluster) and can
be stopped and restarted from it without losing or repeating rows.
"""

from citelens.streaming.authorships import authorship_dedup_stream, read_dedup_table
from citelens.streaming.citations import (
    first_year_stream,
    first_year_stream_to_store,
    read_stream_totals,
    write_stream_totals,
)
from citelens.streaming.deliveries import Deliveries, first_year_stream_from_csv

__all__ = [
    "Deliveries",
    "authorship_dedup_stream",
    "first_year_stream",
    "first_year_stream_from_csv",
    "first_year_stream_to_store",
    "read_dedup_table",
    "read_stream_totals",
    "write_stream_totals",
]
