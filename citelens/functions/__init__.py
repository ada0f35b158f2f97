"""Column expressions shared by the jobs. All are built-in Spark functions."""

from citelens.functions.checks import fail_if, require_columns
from citelens.functions.dates import iso_date, is_iso_date_text
from citelens.functions.numbers import nan_to_null, pseudo_h, text_to_long

__all__ = [
    "fail_if",
    "require_columns",
    "iso_date",
    "is_iso_date_text",
    "nan_to_null",
    "pseudo_h",
    "text_to_long",
]
