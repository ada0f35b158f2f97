"""Columns bound by name to the declared types of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from citelens.functions.checks import fail_if, require_columns
from citelens.functions.numbers import text_to_long
from citelens.schemas import TABLES


def typed(df: DataFrame, table: str, keep_extra: bool = False) -> DataFrame:
    """Bind ``df``'s columns by name to the declared schema of ``table``."""
    declared = TABLES[table]
    require_columns(df, declared, table)
    stored = {f.name: f.dataType for f in df.schema.fields}
    columns = [
        _cast(F.col(name), stored[name], kind, table, name).alias(name)
        for name, kind in declared.items()
    ]
    if keep_extra:
        columns += [F.col(c) for c in df.columns if c not in declared]
    return df.select(*columns)


def _cast(col, stored_type, kind: str, table: str, name: str):
    if kind == "string" or not isinstance(stored_type, StringType):
        return col.cast(kind)
    # Numbers delivered as text: convert, and stop on text that is not one.
    value = text_to_long(col) if kind == "bigint" else col.try_cast(kind)
    message = F.concat(
        F.lit(f"{table}.{name}: not a number: '"), col, F.lit("'")
    )
    return fail_if(col.isNotNull() & value.isNull(), message, value)
