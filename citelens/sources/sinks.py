"""Writers for job outputs.

Outputs are folders of part files. The default mode refuses to replace an
existing folder, so a job never removes data it did not write in the same
run; pass ``mode="overwrite"`` to replace deliberately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    df.write.mode(mode).parquet(path)
    return path


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """CSV with a header row and no index column; quotes doubled inside,
    text written exactly (surrounding spaces kept), null as an empty field.
    In a one-column table that would be an empty line, which readers skip, so
    there a null is a quoted empty text."""
    if len(df.columns) == 1:
        only = F.col(f"`{df.columns[0]}`").cast("string")
        df = df.select(F.coalesce(only, F.lit("")).alias(df.columns[0]))
    (
        df.write.mode(mode)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path
